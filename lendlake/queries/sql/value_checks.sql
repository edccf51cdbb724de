-- Every date and money value of bronze, and whether it can be read.
SELECT
    *,
    CASE column_name
        WHEN 'date' THEN
            regexp_matches(raw_value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
            AND coalesce(try_cast(raw_value[:10] AS DATE) >= DATE '0001-01-01', false)
        ELSE
            raw_value = ''
            OR regexp_full_match(replace(raw_value, ',', ''), '-?[0-9]{1,12}(\.[0-9]{1,2})?')
    END AS readable
FROM (
    SELECT
        seq, batch_no, email, request_id,
        unnest(['date', 'account_balance', 'withdrawals', 'deposits', 'balance']) AS column_name,
        unnest([date, account_balance, withdrawals, deposits, balance]) AS raw_value
    FROM cleaned_rows
)
