SELECT * REPLACE (
    nullif(risk_tier, '') AS risk_tier,
    nullif(repayment_frequency, '') AS repayment_frequency
)
FROM combine_decisions
