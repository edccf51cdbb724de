WITH paired AS (
    SELECT
        *,
        lag(seq) OVER landing AS previous_seq,
        lag(balance) OVER landing + coalesce(deposits, 0) - coalesce(withdrawals, 0) AS expected
    FROM typed_rows
    WHERE account_number <> ''
    WINDOW landing AS (PARTITION BY email, request_id, account_number, ingested_at ORDER BY seq)
)
SELECT
    seq, previous_seq, email, request_id, account_number, date,
    balance::DOUBLE AS balance,
    expected::DOUBLE AS expected_balance,
    (balance - expected)::DOUBLE AS difference
FROM paired
WHERE paired.balance <> expected
