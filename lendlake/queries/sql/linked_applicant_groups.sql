WITH RECURSIVE ties AS (
    SELECT DISTINCT
        lower(email) AS holder,
        unnest(['account ' || nullif(account_number, ''), 'login ' || nullif(login_id, '')]) AS shared
    FROM cleaned_rows
    WHERE email <> ''
), closure (holder_email, other) AS (
    SELECT DISTINCT holder, holder FROM ties
    UNION
    SELECT holder_email, b.holder
    FROM closure JOIN ties AS a ON a.holder = other JOIN ties AS b USING (shared)
)
SELECT holder_email, min(other) AS group_id, count(*) AS group_size
FROM closure
GROUP BY holder_email
