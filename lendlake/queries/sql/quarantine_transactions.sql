SELECT
    seq, column_name, batch_no, email, request_id, raw_value,
    CASE raw_value WHEN '' THEN 'missing' ELSE 'unreadable' END AS reason
FROM value_checks
WHERE NOT readable
