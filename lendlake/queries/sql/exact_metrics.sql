-- The figures behind the credit metrics, as decimals.
WITH flows AS (
    SELECT
        email, request_id,
        max(date) - min(date) + 1 AS span,
        sum(money_in) AS revenue,
        coalesce(sum(money_in) FILTER (anchor - date <= 90), 0) AS revenue_recent,
        coalesce(sum(money_in) FILTER (anchor - date BETWEEN 91 AND 180), 0) AS revenue_prior,
        sum(money_out) AS debits,
        coalesce(sum(money_out) FILTER (anchor - date <= 90), 0) AS debits_recent,
        coalesce(sum(money_out) FILTER (anchor - date BETWEEN 91 AND 180), 0) AS debits_prior,
        last(balance ORDER BY date, seq) AS latest_balance
    FROM typed_rows
    GROUP BY email, request_id
), balances AS (
    SELECT
        email, request_id,
        round((sum(balance) * 1000)::HUGEINT // count(*) * 0.001, 2) AS mean_balance
    FROM series_rows
    WHERE anchor - date < 180 AND balance IS NOT NULL
    GROUP BY email, request_id
), weeks AS (
    SELECT
        email, request_id,
        round((sum(weekly_revenue) * 1000)::HUGEINT // count(*) * 0.001, 2) AS revenue_per_week
    FROM (
        SELECT DISTINCT ON (email, request_id, week(date)) * FROM series_rows WHERE weekly_revenue > 0
    )
    GROUP BY email, request_id
)
SELECT
    *,
    round((revenue * 1000)::HUGEINT // span * 0.001, 2) AS revenue_per_day,
    round((debits * 1000)::HUGEINT // span * 0.001, 2) AS debits_per_day,
    CASE WHEN latest_balance IS NOT NULL THEN greatest(2 * revenue, latest_balance) END AS smart
FROM flows
LEFT JOIN balances USING (email, request_id)
LEFT JOIN weeks USING (email, request_id)
