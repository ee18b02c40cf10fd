-- Pairs of names at most two single-character edits apart, case aside.
WITH names AS (
    SELECT banks, lower(banks) AS low, list(DISTINCT year) FILTER (year IS NOT NULL) AS years
    FROM npa_panel WHERE banks IS NOT NULL GROUP BY banks
)
SELECT a.banks, b.banks AS similar_banks, CAST(levenshtein(a.low, b.low) AS INTEGER) AS edit_distance,
       CAST(coalesce(len(list_intersect(a.years, b.years)), 0) AS BIGINT) AS shared_years
FROM names a JOIN names b ON a.banks < b.banks AND abs(length(a.low) - length(b.low)) <= 2
WHERE levenshtein(a.low, b.low) <= 2
