WITH marked AS (
    SELECT
        email, request_id, date, balance,
        lead(date) OVER series IS NULL AS is_last,
        (lag(balance) OVER series < 0 AND lag(date) OVER series = date - 1) IS NOT TRUE AS starts
    FROM series_rows
    WINDOW series AS (PARTITION BY email, request_id ORDER BY date)
), overdrawn AS (
    SELECT
        *,
        max(date) FILTER (starts) OVER (PARTITION BY email, request_id ORDER BY date) AS start_date
    FROM marked
    WHERE balance < 0
)
SELECT
    email, request_id, start_date,
    max(date) AS end_date,
    count(*)::INT AS days,
    min(balance)::DOUBLE AS lowest_balance,
    first(date ORDER BY balance, date) AS lowest_date,
    bool_or(is_last) AS is_open
FROM overdrawn
GROUP BY email, request_id, start_date
