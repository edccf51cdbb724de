SELECT
    email, request_id, date,
    count(*) AS transaction_count,
    sum(money_in)::DOUBLE AS daily_revenue,
    sum(money_out)::DOUBLE AS daily_debits
FROM (
    SELECT DISTINCT ON (
        email, request_id, account_number, date, description, withdrawals, deposits, balance
    ) *
    FROM typed_rows
)
GROUP BY email, request_id, date
