SELECT
    account_number,
    last(t.seq ORDER BY date, t.seq) AS seq,
    max(date) AS balance_date,
    last(t.balance ORDER BY date, t.seq)::DOUBLE AS balance,
    last(t.balance ORDER BY date, t.seq) < 0 AS is_overdrawn,
    min(t.balance)::DOUBLE AS lowest_balance,
    max(date) FILTER (t.balance < 0) AS last_overdrawn_date
FROM typed_rows AS t
WHERE account_number <> '' AND t.balance IS NOT NULL
GROUP BY account_number
