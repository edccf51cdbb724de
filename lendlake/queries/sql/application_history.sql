-- Identified applications, numbered per customer, with their most used bank.
WITH banks AS (
    SELECT
        email, request_id, financial_institution,
        count(*) AS lines,
        max(request_date_time) AS requested_at
    FROM typed_rows
    WHERE email <> '' AND request_id <> ''
    GROUP BY email, request_id, financial_institution
)
SELECT
    email, request_id,
    lower(email) AS holder_email,
    first(financial_institution ORDER BY lines DESC, financial_institution) AS bank,
    row_number() OVER (PARTITION BY lower(email) ORDER BY max(requested_at), request_id, email)
        AS place
FROM banks
GROUP BY email, request_id
