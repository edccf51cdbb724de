SELECT email, request_id, average_daily_revenue
FROM credit_metrics
