SELECT email, request_id, revenue_total, revenue_recent_90d, revenue_91_to_180d
FROM credit_metrics
