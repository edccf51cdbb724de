SELECT
    email, request_id, risk_tier,
    capacity::DOUBLE AS debt_maximum_capacity,
    0::DOUBLE AS debt_used,
    remaining::DOUBLE AS debt_remaining_capacity,
    debt_guardrail::DOUBLE AS debt_guardrail,
    line::DOUBLE AS credit_limit,
    line_approval::DOUBLE AS credit_approval_amount
FROM terms_by_policy
WHERE policy = 'current'
