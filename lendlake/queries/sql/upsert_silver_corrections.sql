SELECT
    seq, batch_no,
    min(batch_no) OVER line AS first_batch_no,
    * EXCLUDE (seq, batch_no, ingested_at)
FROM cleaned_rows
WINDOW line AS (PARTITION BY email, request_id, date, description)
QUALIFY batch_no = max(batch_no) OVER line
