WITH payers AS (
    SELECT
        email, request_id, counterparty,
        sum(deposits) AS paid,
        sum(deposits) / sum(sum(deposits)) OVER (PARTITION BY email, request_id) AS share
    FROM typed_rows JOIN counterparty_names USING (seq)
    WHERE deposits > 0
    GROUP BY email, request_id, counterparty
)
SELECT
    email, request_id,
    (row_number() OVER (application ORDER BY paid DESC, counterparty))::INT AS rank,
    counterparty,
    paid::DOUBLE AS revenue,
    share,
    sum(share * share) OVER application AS concentration,
    count(*) OVER application AS payer_count
FROM payers
WINDOW application AS (PARTITION BY email, request_id)
QUALIFY rank <= 3
