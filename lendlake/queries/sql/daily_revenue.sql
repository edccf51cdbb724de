SELECT DISTINCT
    email, request_id, date,
    (sum(deposits) OVER (PARTITION BY email, request_id, dayofyear(date)))::DOUBLE AS daily_revenue
FROM typed_rows
WHERE deposits > 0
