SELECT DISTINCT
    email, request_id, date,
    (sum(deposits) OVER (PARTITION BY email, request_id, week(date)))::DOUBLE AS weekly_revenue
FROM typed_rows
WHERE deposits > 0
