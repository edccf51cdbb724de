SELECT * FROM bronze_transactions
