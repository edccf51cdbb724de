SELECT DISTINCT email, request_id, anchor - back::INT AS date
FROM (
    SELECT *, unnest(range(365)) AS back
    FROM (SELECT DISTINCT email, request_id, anchor FROM typed_rows)
)
WHERE date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
