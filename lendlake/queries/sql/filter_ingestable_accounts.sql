SELECT entry_no, account_id, account_number
FROM bank_accounts
WHERE account_id <> '' AND account_number <> ''
