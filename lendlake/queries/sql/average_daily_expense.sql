SELECT email, request_id, average_daily_expense
FROM credit_metrics
