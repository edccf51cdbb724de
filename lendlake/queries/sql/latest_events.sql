-- Each application's latest usable event, and how many it has.
SELECT
    coalesce(email, '') AS email,
    coalesce(request_id, '') AS request_id,
    last(status ORDER BY occurred_at, event_id) AS event_status,
    last(event_id ORDER BY occurred_at, event_id) AS event_id,
    max(occurred_at) AS updated_at,
    count(DISTINCT event_id) AS event_count
FROM status_events
WHERE status IN ('PENDING', 'SENT', 'SCORED', 'COMPLETED', 'FAILED')
GROUP BY 1, 2
