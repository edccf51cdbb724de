SELECT
    seq, username, email, address, financial_institution, employer_name, login_id, request_id,
    request_date_time AS request_datetime,
    request_status, days_detected, tag, account_name, account_number, account_type,
    account_balance::DOUBLE AS account_balance,
    date::TIMESTAMP AS date,
    description, category, subcategory,
    withdrawals::DOUBLE AS withdrawals,
    deposits::DOUBLE AS deposits,
    balance::DOUBLE AS balance,
    deposits > 0 AS is_revenue,
    withdrawals > 0 AS is_debit,
    anchor::TIMESTAMP AS most_recent_statement_date,
    anchor - 30 AS most_recent_statement_date_minus_30d,
    anchor - 60 AS most_recent_statement_date_minus_60d,
    anchor - 90 AS most_recent_statement_date_minus_90d,
    anchor - 180 AS most_recent_statement_date_minus_180d,
    anchor - 365 AS most_recent_statement_date_minus_365d
FROM typed_rows
