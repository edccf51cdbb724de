SELECT email, request_id, date, anchor AS most_recent_statement_date FROM series_rows
