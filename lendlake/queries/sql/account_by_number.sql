SELECT DISTINCT ON (lookup_id) lookup_id, lookup_key AS account_number, entry_no, account_id
FROM lookup_requests LEFT JOIN bank_accounts AS a ON a.account_number = nullif(lookup_key, '')
WHERE kind = 'account_number'
ORDER BY entry_no
