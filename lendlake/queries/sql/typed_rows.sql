-- Readable rows with exact amounts, their login's anchor, and money in and out.
SELECT
    *,
    max(date) OVER (PARTITION BY login_id) AS anchor,
    greatest(coalesce(deposits, 0), 0) AS money_in,
    greatest(coalesce(withdrawals, 0), 0) AS money_out
FROM (
    SELECT * REPLACE (
        try_cast(date[:10] AS DATE) AS date,
        try_cast(replace(account_balance, ',', '') AS DECIMAL(18, 2)) AS account_balance,
        try_cast(replace(withdrawals, ',', '') AS DECIMAL(18, 2)) AS withdrawals,
        try_cast(replace(deposits, ',', '') AS DECIMAL(18, 2)) AS deposits,
        try_cast(replace(balance, ',', '') AS DECIMAL(18, 2)) AS balance
    )
    FROM cleaned_rows
    WHERE seq NOT IN (SELECT seq FROM quarantine_transactions)
)
