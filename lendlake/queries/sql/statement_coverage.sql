SELECT
    email, request_id, account_number,
    min(date) AS first_date,
    max(date) AS last_date,
    (last_date - first_date + 1)::INT AS span_days,
    count(DISTINCT date) AS active_days,
    greatest(max(step) - 1, 0)::INT AS longest_gap_days,
    (max(anchor) - last_date)::INT AS stale_days,
    first_date <= max(anchor) - 180 AS covers_180_days
FROM (
    SELECT
        *,
        date - lag(date) OVER (PARTITION BY email, request_id, account_number ORDER BY date) AS step
    FROM typed_rows
)
GROUP BY email, request_id, account_number
