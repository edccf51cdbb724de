WITH outcomes AS (
    SELECT
        email, request_id, policy,
        coalesce(risk_tier, '') AS tier,
        coalesce(line_approval, 0) AS approved
    FROM terms_by_policy
)
SELECT
    c.tier AS current_tier,
    p.tier AS proposed_tier,
    count(*) AS application_count,
    sum(c.approved)::DOUBLE AS current_approved,
    sum(p.approved)::DOUBLE AS proposed_approved,
    count(*) FILTER (p.approved > c.approved) AS raised_count,
    count(*) FILTER (p.approved < c.approved) AS lowered_count
FROM outcomes AS c JOIN outcomes AS p USING (email, request_id)
WHERE c.policy = 'current' AND p.policy = 'proposed'
GROUP BY c.tier, p.tier
