SELECT email, request_id, estimated_annual_revenue, smart_revenue
FROM credit_metrics
