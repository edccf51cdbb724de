SELECT
    m.*,
    d.* EXCLUDE (email, request_id, average_weekly_revenue) REPLACE (
        nullif(risk_tier, '') AS risk_tier,
        nullif(repayment_frequency, '') AS repayment_frequency
    )
FROM credit_metrics AS m JOIN underwrite_applications AS d USING (email, request_id)
