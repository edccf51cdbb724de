WITH month_ends AS (
    SELECT
        email, request_id,
        last_day(unnest(
            generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)
        )) AS as_of
    FROM typed_rows
    GROUP BY email, request_id
)
SELECT
    email, request_id, as_of,
    sum(money_in)::DOUBLE AS revenue_total,
    coalesce(sum(money_in) FILTER (as_of - date <= 90), 0)::DOUBLE AS revenue_recent_90d,
    coalesce(sum(money_in) FILTER (as_of - date BETWEEN 91 AND 180), 0)::DOUBLE
        AS revenue_91_to_180d,
    sum(money_out)::DOUBLE AS debits_total,
    coalesce(sum(money_out) FILTER (as_of - date <= 90), 0)::DOUBLE AS debits_recent_90d,
    last(balance ORDER BY date, seq)::DOUBLE AS most_recent_balance,
    CASE WHEN most_recent_balance IS NOT NULL THEN
        greatest(2 * revenue_total, most_recent_balance)
    END AS smart_revenue
FROM month_ends JOIN typed_rows USING (email, request_id)
WHERE date <= as_of AND year(as_of) BETWEEN 2023 AND 2025
GROUP BY email, request_id, as_of
