SELECT *
FROM cleaned_rows
QUALIFY
    min(batch_no) OVER (PARTITION BY email, request_id, date, description) = max(batch_no) OVER ()
