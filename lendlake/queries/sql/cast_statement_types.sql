SELECT * REPLACE (date::DATE AS date)
FROM (SELECT * NOT SIMILAR TO '(is|most_recent)_.*' FROM transactions_enriched)
