SELECT
    email, request_id,
    min(ingested_at) AS first_ingested_at,
    count(seq) AS row_count,
    row_number() OVER (ORDER BY first_ingested_at NULLS LAST, email, request_id) AS queue_position
FROM merged_ledger
LEFT JOIN latest_events USING (email, request_id)
LEFT JOIN cleaned_rows USING (email, request_id)
WHERE coalesce(event_status, status) = 'PENDING'
GROUP BY email, request_id
