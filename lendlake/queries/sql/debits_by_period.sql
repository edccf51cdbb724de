SELECT email, request_id, debits_total, debits_recent_90d, debits_91_to_180d
FROM credit_metrics
