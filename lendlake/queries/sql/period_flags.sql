SELECT
    seq, email, request_id, date,
    anchor AS most_recent_statement_date,
    anchor - date < 30 AS is_30d_period,
    anchor - date < 60 AS is_60d_period,
    anchor - date < 90 AS is_90d_period,
    anchor - date < 180 AS is_180d_period,
    anchor - date < 365 AS is_365d_period
FROM typed_rows
