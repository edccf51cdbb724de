SELECT
    later.seq, later.batch_no,
    kept.batch_no AS kept_batch_no,
    email, request_id, date, description, later.account_number, later.withdrawals, later.deposits,
    CASE
        WHEN bool_or(kept.account_number = later.account_number) THEN 'amount_changed'
        ELSE 'other_account'
    END AS reason
FROM cleaned_rows AS later
JOIN transform_statements_merge AS kept USING (email, request_id, date, description)
WHERE later.batch_no > kept.batch_no
GROUP BY ALL
HAVING NOT bool_or(
    kept.account_number = later.account_number
    AND kept.withdrawals = later.withdrawals
    AND kept.deposits = later.deposits
)
