SELECT
    email, request_id, holder_email,
    place::INT AS application_no,
    lag(request_id) OVER holder AS previous_request_id,
    lag(risk_tier) OVER holder AS previous_risk_tier,
    risk_tier,
    (revenue_recent - lag(revenue_recent) OVER holder)::DOUBLE AS revenue_change,
    (mean_balance - lag(mean_balance) OVER holder)::DOUBLE AS balance_change,
    (line_approval - lag(line_approval) OVER holder)::DOUBLE AS approval_change
FROM application_history JOIN terms_by_policy USING (email, request_id)
WHERE policy = 'current'
WINDOW holder AS (PARTITION BY holder_email ORDER BY place)
QUALIFY place > 1
