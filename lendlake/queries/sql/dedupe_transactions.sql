SELECT
    seq,
    lower(email) AS holder_email,
    request_id, account_number, date, description, deposits, withdrawals, balance,
    count(*) OVER alike AS copies
FROM cleaned_rows
WHERE email <> ''
WINDOW alike AS (PARTITION BY lower(email), date, description, deposits, withdrawals)
QUALIFY seq = min(seq) OVER alike
