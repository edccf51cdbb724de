WITH counted AS (
    SELECT
        *,
        row_number() OVER in_call - 1 AS polls,
        first_value(http_status) OVER in_call IS NOT DISTINCT FROM 202 AS was_polled
    FROM (SELECT DISTINCT * FROM decision_responses)
    WINDOW in_call AS (PARTITION BY call_id ORDER BY poll_no, reply_id)
    QUALIFY polls = 0 OR (was_polled AND polls <= 15)
)
SELECT DISTINCT ON (call_id)
    call_id,
    coalesce(c.email, '') AS email,
    coalesce(c.request_id, '') AS request_id,
    CASE
        WHEN NOT unexpected THEN 'decided'
        WHEN unexpected THEN 'unexpected'
        WHEN http_status = 202 THEN 'timed_out'
        ELSE 'failed'
    END AS outcome,
    reply_id,
    polls::INT AS polls,
    c.received_at AS closed_at
FROM counted AS c LEFT JOIN parse_decision_responses USING (reply_id)
ORDER BY CASE WHEN http_status = 200 THEN polls END NULLS LAST, polls DESC
