SELECT
    email, request_id,
    coalesce(event_status, l.status) AS status,
    updated_at,
    coalesce(event_count, 0) AS event_count,
    l.status IS NULL AS is_new
FROM application_ledger AS l FULL JOIN latest_events USING (email, request_id)
