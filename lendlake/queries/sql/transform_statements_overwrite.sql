SELECT * EXCLUDE (batch_no, ingested_at), 'PENDING' AS ledger_status FROM cleaned_rows
