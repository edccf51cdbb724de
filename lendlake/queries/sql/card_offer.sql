SELECT
    email, request_id, risk_tier,
    revenue_per_week::DOUBLE AS average_weekly_revenue,
    revenue_per_week / 7 AS average_calculated_daily_revenue,
    average_calculated_daily_revenue * holdback_pct AS daily_withdrawal,
    daily_withdrawal * card_term_days AS card_max_approval_amount,
    card_approval::DOUBLE AS card_approval_amount
FROM terms_by_policy
WHERE policy = 'current'
