WITH latest AS (
    SELECT DISTINCT ON (holder_email) *, coalesce(risk_tier, '') AS tier
    FROM application_history JOIN underwrite_applications USING (email, request_id)
    ORDER BY place DESC
)
SELECT
    level,
    CASE WHEN level LIKE 'bank%' THEN bank ELSE '*' END AS financial_institution,
    CASE WHEN level LIKE '%tier' THEN tier ELSE '*' END AS risk_tier,
    count(*) AS holder_count,
    count(*) FILTER (credit_approval_amount > 0) AS approved_count,
    coalesce(sum(credit_approval_amount), 0) AS credit_total,
    coalesce(sum(card_approval_amount), 0) AS card_total,
    coalesce(sum(capital_approval_amount), 0) AS capital_total
FROM (SELECT *, unnest(['bank_tier', 'bank', 'tier', 'all']) AS level FROM latest)
GROUP BY 1, 2, 3
