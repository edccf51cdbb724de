WITH pairs AS (
    SELECT DISTINCT
        email, request_id,
        trim(piece[:strpos(piece, '=') - 1], ' ') AS tag_key,
        trim(piece[strpos(piece, '=') + 1:], ' ') AS tag_value
    FROM (SELECT email, request_id, unnest(string_split(tag, ',')) AS piece FROM cleaned_rows)
    WHERE contains(piece, '=') AND tag_key <> ''
)
SELECT *, count(*) OVER (PARTITION BY email, request_id, tag_key) > 1 AS is_conflicting
FROM pairs
