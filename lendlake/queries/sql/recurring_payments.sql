WITH paydays AS (
    SELECT
        email, request_id, account_number, counterparty, date,
        max(withdrawals) AS paid,
        date - lag(date) OVER (
            PARTITION BY email, request_id, account_number, counterparty ORDER BY date
        ) AS gap
    FROM typed_rows JOIN counterparty_names USING (seq)
    WHERE withdrawals > 0 AND counterparty <> ''
    GROUP BY email, request_id, account_number, counterparty, date
)
SELECT
    email, request_id, account_number, counterparty,
    CASE
        WHEN 4 * count(*) FILTER (gap BETWEEN 6 AND 8) >= 3 * count(gap) THEN 'weekly'
        WHEN 4 * count(*) FILTER (gap BETWEEN 13 AND 15) >= 3 * count(gap) THEN 'biweekly'
        WHEN 4 * count(*) FILTER (gap BETWEEN 28 AND 33) >= 3 * count(gap) THEN 'monthly'
    END AS cadence,
    count(*) AS payment_days,
    quantile_disc(paid, 0.5)::DOUBLE AS typical_amount,
    min(date) AS first_date,
    max(date) AS last_date
FROM paydays
GROUP BY email, request_id, account_number, counterparty
HAVING payment_days >= 4 AND cadence IS NOT NULL
