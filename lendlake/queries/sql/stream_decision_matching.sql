SELECT DISTINCT ON (event_id)
    event_id,
    coalesce(e.email, '') AS email,
    coalesce(e.request_id, '') AS request_id,
    occurred_at AS sent_at,
    reply_id IS NOT NULL AS answered,
    reply_id,
    date_sub('second', occurred_at, received_at) AS wait_seconds
FROM status_events AS e
LEFT JOIN decision_responses AS r
    ON http_status = 200
    AND coalesce(r.email, '') = coalesce(e.email, '')
    AND coalesce(r.request_id, '') = coalesce(e.request_id, '')
    AND received_at BETWEEN occurred_at AND occurred_at + INTERVAL 60 SECOND
WHERE status = 'SENT'
ORDER BY received_at, reply_id
