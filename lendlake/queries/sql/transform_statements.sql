SELECT c.* EXCLUDE (batch_no, ingested_at), status AS ledger_status
FROM cleaned_rows AS c JOIN merged_ledger USING (email, request_id)
