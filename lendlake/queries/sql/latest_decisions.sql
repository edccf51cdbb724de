SELECT DISTINCT ON (email, request_id) * EXCLUDE (reply_id, received_at, unexpected)
FROM parse_decision_responses
WHERE NOT unexpected
ORDER BY received_at DESC, reply_id DESC
