SELECT
    email, request_id, average_risk_score,
    factors.* EXCLUDE (email, request_id),
    line.* EXCLUDE (email, request_id, risk_tier),
    card.* EXCLUDE (email, request_id, risk_tier),
    capital.* EXCLUDE (email, request_id)
FROM assign_risk_tier
JOIN risk_factors AS factors USING (email, request_id)
JOIN assign_credit_line AS line USING (email, request_id)
JOIN card_offer AS card USING (email, request_id)
JOIN capital_offer AS capital USING (email, request_id)
