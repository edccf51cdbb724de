SELECT
    email, request_id,
    (row_number() OVER (PARTITION BY email, request_id ORDER BY best - score, factor))::INT AS rank,
    factor, value, label, score,
    score - best AS points_lost
FROM score_risk_factors
JOIN (
    SELECT factor, min(score) AS best FROM score_bands WHERE policy = 'current' GROUP BY factor
) USING (factor)
WHERE score > best
QUALIFY rank <= 4
