SELECT email, request_id, status FROM merged_ledger WHERE is_new
