SELECT
    email, request_id,
    line::DOUBLE AS credit_limit,
    rounding_unit,
    line_approval::DOUBLE AS credit_approval_amount
FROM terms_by_policy
WHERE policy = 'current'
