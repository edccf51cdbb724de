SELECT c.* EXCLUDE (ingested_at), status AS ledger_status
FROM cleaned_rows AS c JOIN merged_ledger USING (email, request_id)
QUALIFY batch_no = min(batch_no) OVER (PARTITION BY email, request_id, date, description)
