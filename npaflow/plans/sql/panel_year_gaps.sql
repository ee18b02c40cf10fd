-- Years missing between each bank's first and last year.
WITH y AS (
    SELECT DISTINCT banks, year FROM panel_rows WHERE year IS NOT NULL
), n AS (
    SELECT banks, year, lead(year) OVER (PARTITION BY banks ORDER BY year) AS next_year FROM y
)
SELECT banks, CAST(g.m AS INTEGER) AS missing_year, CAST(year AS INTEGER) AS previous_year, CAST(next_year AS INTEGER) AS next_year
FROM n, LATERAL (SELECT unnest(range(n.year + 1, n.next_year)) AS m) g
WHERE next_year - year > 1
