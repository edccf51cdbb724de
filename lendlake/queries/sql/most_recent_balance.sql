SELECT email, request_id, most_recent_balance_across_bank_accounts AS most_recent_balance
FROM credit_metrics
