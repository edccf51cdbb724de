SELECT
    l.email, l.request_id,
    l.status AS previous_status,
    CASE WHEN d.email IS NULL THEN l.status ELSE 'SCORED' END AS status,
    risk_tier, credit_approval_amount
FROM merged_ledger AS l
LEFT JOIN assign_credit_line AS d
    ON d.email = l.email AND d.request_id = l.request_id AND l.status = 'PENDING'
