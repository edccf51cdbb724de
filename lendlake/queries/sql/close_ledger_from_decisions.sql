SELECT
    email, request_id,
    l.status AS previous_status,
    CASE
        WHEN count(c.call_id) = 0 THEN l.status
        WHEN last(outcome ORDER BY closed_at, c.call_id) = 'decided' THEN 'COMPLETED'
        ELSE 'FAILED'
    END AS status,
    last(c.call_id ORDER BY closed_at, c.call_id) AS call_id,
    count(c.call_id) AS call_count
FROM application_ledger AS l LEFT JOIN resolve_decision_calls AS c USING (email, request_id)
GROUP BY email, request_id, l.status
