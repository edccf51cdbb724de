-- Every application under both policies, with its metrics, its tier's terms and exact offers.
WITH means AS (
    SELECT email, request_id, policy, count(score)::INT AS scored_factors, avg(score) AS mean
    FROM scores_by_policy
    GROUP BY email, request_id, policy
), tiered AS (
    SELECT DISTINCT ON (email, request_id, m.policy) m.*, t.* EXCLUDE (policy)
    FROM means AS m
    LEFT JOIN risk_tiers AS t
        ON t.policy = m.policy AND mean IS NOT NULL
        AND (mean >= lo) IS NOT FALSE AND (mean < hi) IS NOT FALSE
    ORDER BY tier_id
)
SELECT
    *,
    CASE WHEN rounding_unit > 0 THEN rounding_unit::HUGEINT END AS unit,
    smart * capacity_pct AS capacity,
    CASE WHEN capacity IS NOT NULL THEN greatest(capacity, 0) END AS remaining,
    CASE WHEN remaining + debt_guardrail IS NOT NULL THEN least(remaining, debt_guardrail) END AS line,
    (line * 1000000)::HUGEINT // (unit * 1000000) * unit AS line_approval,
    revenue_per_week * holdback_pct AS holdback,
    (holdback * 1000000)::HUGEINT * card_term_days // (unit * 7000000) * unit AS card_approval,
    (holdback * 1000000)::HUGEINT * length_multiplier_in_weeks // (unit * 1000000) * unit AS advance
FROM tiered JOIN exact_metrics USING (email, request_id)
