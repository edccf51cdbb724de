-- The daily series with exact amounts. A quotient is cut to tenths of a cent and then rounded,
-- which rounds halves away from zero without any floating point.
WITH per_day AS (
    SELECT
        email, request_id, date,
        max(anchor) AS anchor,
        sum(money_in) AS earned,
        round((sum(balance) * 1000)::HUGEINT // nullif(count(balance), 0) * 0.001, 2) AS mean,
        sum(sum(money_in)) OVER (PARTITION BY email, request_id, dayofyear(date)) AS same_day_number,
        sum(sum(money_in)) OVER (PARTITION BY email, request_id, week(date)) AS same_week_number
    FROM typed_rows
    GROUP BY email, request_id, date
)
SELECT
    s.email, s.request_id, s.date,
    known.mean AS balance,
    CASE WHEN d.earned > 0 THEN d.same_day_number END AS daily_revenue,
    CASE WHEN d.earned > 0 THEN d.same_week_number END AS weekly_revenue,
    max(d.anchor) OVER (PARTITION BY s.email, s.request_id) AS anchor
FROM date_spine AS s
LEFT JOIN per_day AS d ON (d.email, d.request_id, d.date) = (s.email, s.request_id, s.date)
ASOF LEFT JOIN (
    FROM per_day SEMI JOIN date_spine USING (email, request_id, date) WHERE mean IS NOT NULL
) AS known ON known.email = s.email AND known.request_id = s.request_id AND known.date <= s.date
