WITH RECURSIVE transfers AS (
    SELECT account_number AS payer, description[13:] AS payee, email, withdrawals
    FROM typed_rows
    WHERE withdrawals > 0 AND starts_with(description, 'TRANSFER TO ') AND payer NOT IN ('', payee)
), reaches (origin, target) AS (
    SELECT DISTINCT payer, payee FROM transfers
    UNION
    SELECT origin, payee FROM reaches JOIN transfers ON payer = target
), members AS (
    SELECT origin AS account_number, min(target) AS circle_id, count(*) AS circle_size
    FROM (FROM reaches INTERSECT SELECT target, origin FROM reaches)
    GROUP BY origin
)
SELECT DISTINCT
    a.*,
    count(DISTINCT nullif(lower(email), '')) OVER (PARTITION BY a.circle_id) AS holder_count,
    (sum(withdrawals) OVER (PARTITION BY payer))::DOUBLE AS sent_in_circle
FROM transfers
JOIN members AS a ON a.account_number = payer
JOIN members AS b ON b.account_number = payee AND b.circle_id = a.circle_id
