-- Names that differ only in case, spacing or punctuation.
WITH k AS (
    SELECT banks, regexp_replace(lower(banks), '[^\p{L}\p{N}]', '', 'g') AS match_key FROM panel_rows
)
SELECT match_key, list_sort(list(DISTINCT banks)) AS variants,
       CAST(count(DISTINCT banks) AS INTEGER) AS variant_count, count(*) AS rows
FROM k GROUP BY match_key HAVING count(DISTINCT banks) >= 2
