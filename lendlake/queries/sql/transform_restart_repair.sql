SELECT email, request_id, status, is_new, count(seq) AS silver_rows
FROM merged_ledger LEFT JOIN transform_statements_merge USING (email, request_id)
GROUP BY email, request_id, status, is_new
