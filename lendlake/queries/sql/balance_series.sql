SELECT
    email, request_id,
    (row_number() OVER (PARTITION BY email, request_id ORDER BY date))::INT AS point_no,
    date,
    revised_average_balance,
    format('${:,.2f}', revised_average_balance) AS balance_text
FROM daily_transactions
