SELECT m.*, d.* EXCLUDE (email, request_id, average_weekly_revenue)
FROM credit_metrics AS m LEFT JOIN latest_decisions AS d USING (email, request_id)
