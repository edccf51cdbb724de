WITH timed AS (
    SELECT
        (coalesce(email, ''), coalesce(request_id, '')) AS application,
        status, occurred_at,
        min(occurred_at) FILTER (status = 'SENT') OVER (PARTITION BY application) AS sent_at
    FROM status_events
), progress AS (
    SELECT
        sent_at,
        list(status) AS reached,
        date_sub('second', sent_at, min(occurred_at) FILTER (status = 'SCORED')) AS wait
    FROM timed
    WHERE occurred_at >= sent_at
    GROUP BY application, sent_at
)
SELECT
    date_trunc('month', sent_at)::DATE AS month,
    count(*) AS sent_count,
    count(wait) AS scored_count,
    count(*) FILTER (list_contains(reached, 'COMPLETED')) AS completed_count,
    count(*) FILTER (list_contains(reached, 'FAILED')) AS failed_count,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_wait_seconds,
    list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_wait_seconds
FROM progress
GROUP BY month
