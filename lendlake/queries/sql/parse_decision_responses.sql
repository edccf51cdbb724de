WITH replies AS (
    SELECT DISTINCT
        reply_id,
        coalesce(email, '') AS email,
        coalesce(request_id, '') AS request_id,
        received_at,
        CASE WHEN json_valid(body) THEN body -> '$.data' END AS data
    FROM decision_responses
    WHERE http_status = 200
), members AS (
    SELECT reply_id, json_type(data, name) AS kind, (name, data ->> name) AS entry
    FROM (SELECT reply_id, data, unnest(json_keys(data)) AS name FROM replies)
), by_kind AS (
    SELECT
        reply_id,
        map_from_entries(list(entry) FILTER (kind = 'VARCHAR')) AS strings,
        map_from_entries(list(entry) FILTER (kind IN ('BIGINT', 'UBIGINT'))) AS integers,
        map_from_entries(list(entry) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) AS numbers
    FROM members
    GROUP BY reply_id
)
SELECT
    reply_id, email, request_id, received_at,
    json_type(data) IS DISTINCT FROM 'OBJECT' AS unexpected,
    numbers['average_risk_score']::DOUBLE AS average_risk_score,
    numbers['average_daily_balance_to_estimated_monthly_revenue']::DOUBLE
        AS average_daily_balance_to_estimated_monthly_revenue,
    numbers['debt_revenue_ratio']::DOUBLE AS debt_revenue_ratio,
    numbers['change_in_estimated_bank_revenue_qoq']::DOUBLE
        AS change_in_estimated_bank_revenue_qoq,
    numbers['current_balance_to_avg_balance_in_last_6_months']::DOUBLE
        AS current_balance_to_avg_balance_in_last_6_months,
    numbers['monthly_burn']::DOUBLE AS monthly_burn,
    numbers['runway_months']::DOUBLE AS runway_months,
    numbers['debt_maximum_capacity']::DOUBLE AS debt_maximum_capacity,
    numbers['debt_used']::DOUBLE AS debt_used,
    numbers['debt_remaining_capacity']::DOUBLE AS debt_remaining_capacity,
    numbers['debt_guardrail']::DOUBLE AS debt_guardrail,
    numbers['credit_limit']::DOUBLE AS credit_limit,
    numbers['credit_approval_amount']::DOUBLE AS credit_approval_amount,
    numbers['average_weekly_revenue']::DOUBLE AS average_weekly_revenue,
    numbers['average_calculated_daily_revenue']::DOUBLE AS average_calculated_daily_revenue,
    numbers['daily_withdrawal']::DOUBLE AS daily_withdrawal,
    numbers['card_max_approval_amount']::DOUBLE AS card_max_approval_amount,
    numbers['card_approval_amount']::DOUBLE AS card_approval_amount,
    strings['risk_tier'] AS risk_tier,
    integers['length_multiplier_in_weeks']::INT AS length_multiplier_in_weeks,
    strings['repayment_frequency'] AS repayment_frequency,
    numbers['capital_max_approval_amount']::DOUBLE AS capital_max_approval_amount,
    numbers['capital_mca_approval_amount']::DOUBLE AS capital_mca_approval_amount,
    numbers['capital_approval_amount']::DOUBLE AS capital_approval_amount
FROM replies LEFT JOIN by_kind USING (reply_id)
