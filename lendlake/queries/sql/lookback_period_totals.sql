SELECT
    email, request_id, period_days,
    count(*) FILTER (date > anchor - period_days) AS transaction_count,
    count(DISTINCT date) FILTER (date > anchor - period_days) AS active_days,
    coalesce(sum(money_in) FILTER (date > anchor - period_days), 0)::DOUBLE AS revenue,
    coalesce(sum(money_out) FILTER (date > anchor - period_days), 0)::DOUBLE AS debits
FROM (SELECT *, unnest([30, 60, 90, 180, 365]) AS period_days FROM typed_rows)
GROUP BY email, request_id, period_days
