SELECT seq, amount, CASE amount > 0 WHEN true THEN 'credit' WHEN false THEN 'debit' END AS type
FROM parse_signed_amount
