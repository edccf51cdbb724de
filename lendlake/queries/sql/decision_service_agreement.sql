SELECT
    CASE WHEN l.email IS NULL THEN 'absent' ELSE coalesce(l.risk_tier, '') END AS local_tier,
    CASE WHEN s.email IS NULL THEN 'absent' ELSE coalesce(s.risk_tier, '') END AS service_tier,
    count(*) AS application_count,
    count(l.credit_limit + s.credit_limit) AS compared_count,
    sum(l.credit_limit) FILTER (s.credit_limit IS NOT NULL) AS local_limit_total,
    sum(s.credit_limit) FILTER (l.credit_limit IS NOT NULL) AS service_limit_total,
    avg(abs(l.credit_limit - s.credit_limit)) AS mean_absolute_gap
FROM assign_credit_line AS l
FULL JOIN latest_decisions AS s ON s.email = l.email AND s.request_id = l.request_id
GROUP BY local_tier, service_tier
