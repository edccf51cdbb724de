SELECT
    email, request_id, date,
    round((sum(balance) * 1000)::HUGEINT // nullif(count(balance), 0) * 0.001, 2)::DOUBLE
        AS average_balance
FROM date_spine LEFT JOIN typed_rows USING (email, request_id, date)
GROUP BY email, request_id, date
