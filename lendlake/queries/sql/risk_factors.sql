SELECT
    email, request_id,
    mean_balance / (nullif(2 * revenue, 0) / 12)
        AS average_daily_balance_to_estimated_monthly_revenue,
    0 / nullif(2 * revenue, 0) AS debt_revenue_ratio,
    (revenue_recent - revenue_prior) / nullif(revenue_prior, 0)
        AS change_in_estimated_bank_revenue_qoq,
    latest_balance / nullif(mean_balance, 0) AS current_balance_to_avg_balance_in_last_6_months,
    (debits_recent - revenue_recent) / 3 AS monthly_burn,
    CASE WHEN monthly_burn > 0 THEN latest_balance / monthly_burn END AS runway_months
FROM exact_metrics
