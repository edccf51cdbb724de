SELECT
    account_id,
    count(*) AS row_count,
    account_id IN (SELECT account_id FROM bank_accounts WHERE account_id <> '') AS is_registered,
    account_id IN (
        SELECT account_id FROM bank_accounts WHERE account_id <> '' AND statement_file IS NOT NULL
    ) AS is_valid
FROM cleaned_rows
GROUP BY account_id
