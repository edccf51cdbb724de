SELECT seq, login_id, date, anchor AS most_recent_statement_date FROM typed_rows
