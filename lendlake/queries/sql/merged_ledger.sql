-- The stored ledger with the applications of bronze that it lacks.
SELECT email, request_id, status, false AS is_new FROM application_ledger
UNION ALL
SELECT *, true FROM pending_applications ANTI JOIN application_ledger USING (email, request_id)
