-- Bronze with its blanks filled.
SELECT
    seq,
    batch_no,
    ingested_at,
    coalesce(username, '') AS username,
    coalesce(email, '') AS email,
    coalesce(address, '') AS address,
    coalesce(financial_institution, '') AS financial_institution,
    coalesce(employer_name, '') AS employer_name,
    coalesce(login_id, '') AS login_id,
    coalesce(request_id, '') AS request_id,
    coalesce(request_date_time, '') AS request_date_time,
    coalesce(request_status, '') AS request_status,
    coalesce(days_detected, '') AS days_detected,
    coalesce(tag, '') AS tag,
    coalesce(account_name, '') AS account_name,
    coalesce(account_number, '') AS account_number,
    coalesce(account_type, '') AS account_type,
    coalesce(account_balance, '') AS account_balance,
    coalesce(date, '') AS date,
    coalesce(description, '') AS description,
    coalesce(category, '') AS category,
    coalesce(subcategory, '') AS subcategory,
    coalesce(withdrawals, '') AS withdrawals,
    coalesce(deposits, '') AS deposits,
    coalesce(balance, '') AS balance,
    CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END AS amount,
    coalesce(type, '') AS type,
    coalesce(account_id, '') AS account_id
FROM bronze_transactions
