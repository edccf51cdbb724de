SELECT email, request_id, date, revised_average_balance FROM daily_transactions
