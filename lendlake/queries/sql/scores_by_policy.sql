-- Every factor of every application, scored under both policies.
WITH subjects AS (
    SELECT *, unnest(['current', 'proposed']) AS policy
    FROM (
        SELECT *, NULL AS label
        FROM risk_factors
        UNPIVOT INCLUDE NULLS (value FOR factor IN (COLUMNS(* EXCLUDE (email, request_id))))
        UNION ALL
        SELECT email, request_id, 'years_in_business', NULL, 'More than 5 years' FROM risk_factors
    )
)
SELECT s.*, min(band_id) AS band_id, arg_min(score, band_id) AS score
FROM subjects AS s
LEFT JOIN score_bands AS b
    ON b.policy = s.policy AND b.factor = s.factor AND CASE
        WHEN is_null_default THEN value IS NULL AND s.label IS NULL
        WHEN value IS NULL THEN b.label = s.label
        ELSE (round(value, 6) >= lo) IS NOT FALSE AND (round(value, 6) < hi) IS NOT FALSE
    END
GROUP BY ALL
