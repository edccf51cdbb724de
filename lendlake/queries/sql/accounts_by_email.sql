SELECT
    lookup_key AS requested_email,
    entry_no,
    (row_number() OVER (PARTITION BY lookup_key ORDER BY entry_no))::INT AS position,
    account_id, account_number,
    count(*) AS request_count
FROM lookup_requests JOIN bank_accounts ON lower(holder.email) = lower(lookup_key)
WHERE kind = 'email' AND lookup_key <> ''
GROUP BY lookup_key, entry_no, account_id, account_number
