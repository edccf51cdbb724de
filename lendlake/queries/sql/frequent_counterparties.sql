SELECT counterparty, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM counterparty_names
WHERE counterparty <> ''
GROUP BY counterparty
QUALIFY estimated_rows >= 0.0015 * total_rows
