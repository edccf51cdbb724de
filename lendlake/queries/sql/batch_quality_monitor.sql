SELECT
    batch_no, financial_institution,
    count(*) AS row_count,
    count(*) FILTER ('' IN (email, request_id, login_id)) AS missing_key_rows,
    count(*) FILTER (is_unreadable) AS unreadable_rows,
    count(*) FILTER (withdrawals <> '' AND deposits <> '') AS two_sided_rows,
    count(*) FILTER (seq > first_seq) AS repeated_rows,
    missing_key_rows > 0.05 * row_count OR unreadable_rows > 0.01 * row_count AS alert
FROM (
    SELECT
        *,
        seq IN (SELECT seq FROM quarantine_transactions) AS is_unreadable,
        min(seq) OVER (
            PARTITION BY
                email, request_id, account_number, date, description, withdrawals, deposits, balance
        ) AS first_seq
    FROM cleaned_rows
)
GROUP BY batch_no, financial_institution
