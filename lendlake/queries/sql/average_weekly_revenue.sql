SELECT email, request_id, average_weekly_revenue
FROM credit_metrics
