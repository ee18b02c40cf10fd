-- Each bank's first and last year, span, years reported and years missing.
WITH g AS (
    SELECT banks, min(year) AS y0, max(year) AS y1, count(DISTINCT year) AS dy, count(*) AS r
    FROM panel_rows WHERE year IS NOT NULL GROUP BY banks
), t AS (
    SELECT p.banks, max(p.bank_type) AS bank_type
    FROM panel_rows p JOIN g ON p.banks = g.banks AND p.year = g.y1 GROUP BY p.banks
)
SELECT g.banks, t.bank_type, CAST(y0 AS INTEGER) AS first_year, CAST(y1 AS INTEGER) AS last_year,
       CAST(y1 - y0 AS INTEGER) AS span_years, dy AS distinct_years, r AS rows,
       CAST(y1 - y0 + 1 - dy AS BIGINT) AS missing_years
FROM g JOIN t ON g.banks = t.banks
