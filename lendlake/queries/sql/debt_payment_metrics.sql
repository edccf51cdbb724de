WITH labelled AS (
    SELECT
        *,
        anchor - date AS age,
        money_out * (subcategory = 'credit_card_payment')::INT AS card,
        money_out * (subcategory = 'loan_payment')::INT AS loan
    FROM typed_rows
)
SELECT
    email, request_id,
    sum(card)::DOUBLE AS credit_card_payments,
    coalesce(sum(card) FILTER (age <= 90), 0)::DOUBLE AS credit_card_recent_90d,
    coalesce(sum(card) FILTER (age BETWEEN 91 AND 180), 0)::DOUBLE AS credit_card_91_to_180d,
    sum(loan)::DOUBLE AS existing_debt_payments_consideration,
    sum(card + loan) / nullif(sum(money_in), 0) AS debt_service_ratio
FROM labelled
GROUP BY email, request_id
