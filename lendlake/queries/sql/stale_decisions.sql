WITH decided AS (
    SELECT email, request_id, reply_id, received_at AS decided_at, credit_limit
    FROM parse_decision_responses
    WHERE NOT unexpected
    QUALIFY row_number() OVER (
        PARTITION BY email, request_id ORDER BY received_at DESC, reply_id DESC
    ) = 1
),
lines AS (
    SELECT line.email, line.request_id, line.account_number, line.date, line.description,
        line.withdrawals::DECIMAL(14, 2) AS paid, line.deposits::DECIMAL(14, 2) AS received,
        min(ingested_at) AS landed_at
    FROM transactions_enriched AS line JOIN bronze_transactions USING (seq)
    GROUP BY ALL
),
judged AS (
    SELECT *, landed_at > decided_at AS is_late FROM lines JOIN decided USING (email, request_id)
)
SELECT email, request_id, reply_id, decided_at, credit_limit,
    count(*) FILTER (NOT is_late) AS known_lines,
    count(*) FILTER (is_late) AS late_lines,
    min(landed_at) FILTER (is_late) AS first_late_at,
    count(DISTINCT account_number)
        - count(DISTINCT account_number) FILTER (NOT is_late) AS late_accounts,
    coalesce(sum(received) FILTER (received > 0 AND NOT is_late), 0)::DOUBLE AS known_revenue,
    coalesce(sum(received) FILTER (received > 0 AND is_late), 0)::DOUBLE AS late_revenue,
    coalesce(sum(paid) FILTER (paid > 0 AND is_late), 0)::DOUBLE AS late_debits
FROM judged
GROUP BY ALL
HAVING late_lines > 0
