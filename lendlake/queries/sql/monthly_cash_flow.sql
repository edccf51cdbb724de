WITH dated AS (
    SELECT *, date_trunc('month', date)::DATE AS month
    FROM typed_rows
    WHERE year(date) BETWEEN 2023 AND 2025
), months AS (
    SELECT
        email, request_id,
        unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM dated
    GROUP BY email, request_id
), kinds AS (
    SELECT email, request_id, month, subcategory, sum(money_in) AS earned, sum(money_out) AS spent
    FROM dated
    GROUP BY email, request_id, month, subcategory
), totals AS (
    SELECT
        email, request_id, month,
        coalesce(sum(earned), 0) AS money_in,
        coalesce(sum(spent), 0) AS money_out,
        lag(sum(earned)) OVER (PARTITION BY email, request_id ORDER BY month) AS money_in_before,
        first(subcategory ORDER BY spent DESC, subcategory)
            FILTER (spent > 0 AND subcategory <> '') AS top_spend_subcategory
    FROM months LEFT JOIN kinds USING (email, request_id, month)
    GROUP BY email, request_id, month
)
SELECT
    email, request_id, month,
    money_in::DOUBLE AS revenue,
    money_out::DOUBLE AS debits,
    (money_in - money_out)::DOUBLE AS net_flow,
    (money_in - money_in_before) / nullif(money_in_before, 0) AS revenue_growth,
    top_spend_subcategory
FROM totals
