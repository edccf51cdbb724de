WITH chosen AS (
    SELECT
        seq, deposits, withdrawals,
        replace(coalesce(nullif(deposits, ''), nullif(withdrawals, ''), '0'), ',', '') AS digits,
        CASE WHEN deposits <> '' THEN 1 ELSE -1 END AS direction
    FROM bronze_transactions
)
SELECT
    seq, deposits, withdrawals,
    CASE WHEN regexp_full_match(digits, '-?[0-9]{1,12}(\.[0-9]{1,2})?') THEN
        (direction * try_cast(digits AS DECIMAL(18, 2)))::DOUBLE
    END AS amount
FROM chosen
