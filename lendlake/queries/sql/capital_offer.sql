SELECT
    email, request_id, risk_tier, length_multiplier_in_weeks, repayment_frequency,
    (holdback * length_multiplier_in_weeks)::DOUBLE AS capital_max_approval_amount,
    advance::DOUBLE AS capital_mca_approval_amount,
    CASE WHEN advance IS NOT NULL AND debt_guardrail IS NOT NULL THEN
        least(advance::DOUBLE, debt_guardrail::DOUBLE)
    END AS capital_approval_amount
FROM terms_by_policy
WHERE policy = 'current'
