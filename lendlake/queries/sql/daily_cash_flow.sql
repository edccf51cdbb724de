SELECT
    email, request_id, date,
    anchor::TIMESTAMP AS most_recent_statement_date,
    sum(money_in)::DOUBLE AS daily_revenue,
    sum(money_out)::DOUBLE AS daily_debits,
    count(*) AS transaction_count
FROM typed_rows
GROUP BY email, request_id, date, anchor
