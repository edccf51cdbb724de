WITH judged AS (
    SELECT
        email, request_id, money_in,
        money_in > 0 AND account_number <> '' AND EXISTS (
            FROM typed_rows AS w
            WHERE w.email = d.email AND w.request_id = d.request_id AND w.withdrawals = d.deposits
                AND d.date - w.date IN (0, 1) AND w.account_number NOT IN ('', d.account_number)
        ) AS is_internal
    FROM typed_rows AS d
)
SELECT
    email, request_id,
    sum(money_in)::DOUBLE AS revenue_total,
    count(*) FILTER (is_internal) AS internal_count,
    coalesce(sum(money_in) FILTER (is_internal), 0)::DOUBLE AS internal_total,
    coalesce(sum(money_in) FILTER (NOT is_internal), 0)::DOUBLE AS net_revenue
FROM judged
GROUP BY email, request_id
