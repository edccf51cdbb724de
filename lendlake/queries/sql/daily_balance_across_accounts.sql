WITH closings AS (
    SELECT email, request_id, account_number, date, last(balance ORDER BY seq) AS closing
    FROM typed_rows
    WHERE balance IS NOT NULL
    GROUP BY email, request_id, account_number, date
), account_days AS (
    FROM date_spine
    JOIN (SELECT DISTINCT email, request_id, account_number FROM typed_rows) USING (email, request_id)
)
SELECT
    email, request_id, date,
    sum(closing)::DOUBLE AS total_balance,
    count(closing) AS known_accounts,
    count(*) FILTER (closing < 0) AS overdrawn_accounts
FROM account_days ASOF LEFT JOIN closings USING (email, request_id, account_number, date)
GROUP BY email, request_id, date
