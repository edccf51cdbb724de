SELECT
    (row_number() OVER (ORDER BY revenue_total DESC, email, request_id))::INT AS position,
    email, request_id, revenue_total,
    count(*) AS overdrawn_days,
    min(balance)::DOUBLE AS lowest_balance
FROM credit_metrics JOIN series_rows USING (email, request_id)
WHERE balance < 0
GROUP BY email, request_id, revenue_total
QUALIFY position <= 10
