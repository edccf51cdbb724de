SELECT
    email, request_id, date,
    balance::DOUBLE AS revised_average_balance,
    daily_revenue::DOUBLE AS daily_revenue,
    weekly_revenue::DOUBLE AS weekly_revenue,
    anchor::TIMESTAMP AS most_recent_statement_date,
    anchor - 30 AS most_recent_statement_date_minus_30d,
    anchor - 60 AS most_recent_statement_date_minus_60d,
    anchor - 90 AS most_recent_statement_date_minus_90d,
    anchor - 180 AS most_recent_statement_date_minus_180d,
    anchor - 365 AS most_recent_statement_date_minus_365d
FROM series_rows
