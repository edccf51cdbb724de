WITH replayed AS (
    SELECT
        email, request_id, card_approval, card_term_days, balance,
        card_term_days - (max(date) OVER (PARTITION BY email, request_id) - date) AS repayments,
        balance * 100 - card_approval * 100 * repayments // card_term_days AS cents_left
    FROM series_rows JOIN terms_by_policy USING (email, request_id)
    WHERE policy = 'current' AND card_approval > 0 AND card_term_days > 0
)
SELECT
    email, request_id,
    card_approval::DOUBLE AS card_approval_amount,
    card_term_days,
    count(balance) AS known_days,
    count(*) FILTER (balance < 0) AS overdrawn_days,
    count(*) FILTER (cents_left < 0) AS overdrawn_days_with_advance,
    min(cents_left) / 100 AS lowest_balance_with_advance
FROM replayed
WHERE repayments > 0
GROUP BY email, request_id, card_approval, card_term_days
