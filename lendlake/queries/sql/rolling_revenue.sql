SELECT
    s.email, s.request_id, s.date,
    coalesce(sum(money_in) FILTER (s.date - t.date < 7), 0)::DOUBLE AS revenue_7d,
    coalesce(sum(money_in) FILTER (s.date - t.date < 30), 0)::DOUBLE AS revenue_30d,
    coalesce(sum(money_in), 0)::DOUBLE AS revenue_90d,
    coalesce(sum(money_in - money_out) FILTER (s.date - t.date < 30), 0)::DOUBLE AS net_flow_30d
FROM date_spine AS s
LEFT JOIN typed_rows AS t
    ON t.email = s.email AND t.request_id = s.request_id AND t.date BETWEEN s.date - 89 AND s.date
GROUP BY s.email, s.request_id, s.date
