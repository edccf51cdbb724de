SELECT DISTINCT
    email, request_id, date,
    anchor AS most_recent_statement_date,
    anchor - 30 AS most_recent_statement_date_minus_30d,
    anchor - 60 AS most_recent_statement_date_minus_60d,
    anchor - 90 AS most_recent_statement_date_minus_90d,
    anchor - 180 AS most_recent_statement_date_minus_180d,
    anchor - 365 AS most_recent_statement_date_minus_365d,
    anchor - 365 AS start_date,
    anchor AS end_date
FROM typed_rows
