SELECT seq, deposits, withdrawals, is_revenue, is_debit FROM transactions_enriched
