SELECT email, request_id, scored_factors, mean AS average_risk_score, tier_id, risk_tier
FROM terms_by_policy
WHERE policy = 'current'
