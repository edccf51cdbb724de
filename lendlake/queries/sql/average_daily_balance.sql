SELECT email, request_id, average_daily_balance
FROM credit_metrics
