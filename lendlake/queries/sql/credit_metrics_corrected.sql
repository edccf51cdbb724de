WITH aged AS (
    SELECT
        lower(email) AS holder, request_id, date, money_in,
        max(date) OVER (PARTITION BY lower(email), request_id) - date AS age
    FROM typed_rows
)
SELECT
    holder AS email,
    request_id,
    max(date) AS anchor_date,
    (max(age) + 1)::INT AS span_days,
    sum(money_in)::DOUBLE AS revenue_total,
    coalesce(sum(money_in) FILTER (age < 90), 0)::DOUBLE AS revenue_recent_90d,
    coalesce(sum(money_in) FILTER (age >= 90 AND age < 180), 0)::DOUBLE AS revenue_91_to_180d,
    round((sum(money_in) * 365000)::HUGEINT // span_days * 0.001, 2)::DOUBLE
        AS estimated_annual_revenue,
    round(
        (sum(money_in) FILTER (age < 365) * 1000)::HUGEINT
        // nullif(count(DISTINCT yearweek(date)) FILTER (age < 365 AND money_in > 0), 0) * 0.001,
        2
    )::DOUBLE AS average_weekly_revenue
FROM aged
GROUP BY holder, request_id
