SELECT
    request_id,
    email,
    revenue::DOUBLE AS revenue_total_credit,
    revenue::DOUBLE AS revenue_total,
    revenue_recent::DOUBLE AS revenue_recent_90d,
    revenue_prior::DOUBLE AS revenue_91_to_180d,
    debits::DOUBLE AS debits_total,
    debits_recent::DOUBLE AS debits_recent_90d,
    debits_prior::DOUBLE AS debits_91_to_180d,
    0 AS credit_card_payments,
    0 AS credit_card_recent_90d,
    0 AS credit_card_91_to_180d,
    mean_balance::DOUBLE AS average_daily_balance_across_bank_accounts,
    latest_balance::DOUBLE AS most_recent_balance_across_bank_accounts,
    (2 * revenue)::DOUBLE AS estimated_annual_revenue,
    mean_balance::DOUBLE AS average_daily_balance,
    revenue_per_day::DOUBLE AS average_daily_revenue,
    debits_per_day::DOUBLE AS average_daily_expense,
    smart::DOUBLE AS smart_revenue,
    0 AS existing_debt_payments_consideration,
    revenue_per_week::DOUBLE AS average_weekly_revenue
FROM exact_metrics
