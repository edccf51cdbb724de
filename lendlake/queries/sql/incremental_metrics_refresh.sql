WITH marked AS (
    SELECT
        email, request_id, is_late,
        anchor > max(date) FILTER (NOT is_late) OVER (PARTITION BY login_id) AS moved
    FROM (
        SELECT *, batch_no = (SELECT max(batch_no) FROM bronze_transactions) AS is_late
        FROM typed_rows
    )
), reasons AS (
    SELECT
        email, request_id,
        CASE
            WHEN bool_and(is_late) THEN 'new'
            WHEN bool_or(is_late) THEN 'new_rows'
            WHEN bool_or(moved) THEN 'anchor_moved'
            ELSE 'untouched'
        END AS refresh_reason
    FROM marked
    GROUP BY email, request_id
)
SELECT * FROM credit_metrics JOIN reasons USING (email, request_id)
