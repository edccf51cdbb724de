SELECT
    seq,
    upper(trim(
        regexp_replace(regexp_replace(description, '#[0-9]+', '', 'g'), '[[:space:]]+', ' ', 'g'),
        ' '
    )) AS counterparty
FROM cleaned_rows
