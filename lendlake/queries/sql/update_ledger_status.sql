SELECT
    email, request_id,
    status AS previous_status,
    coalesce(event_status, status) AS status,
    event_id, updated_at
FROM application_ledger LEFT JOIN latest_events USING (email, request_id)
