SELECT DISTINCT email, request_id, 'PENDING' AS status FROM cleaned_rows
