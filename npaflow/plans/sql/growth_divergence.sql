-- NPA growth against loan growth from each bank's first to its last year.
WITH per_year AS (
    SELECT banks, year, max(gross_npas) AS n, max(gross_advances) AS a, max(bank_type) AS t
    FROM panel_rows WHERE year IS NOT NULL GROUP BY banks, year
), bounds AS (
    SELECT banks, min(year) AS y0, max(year) AS y1 FROM per_year GROUP BY banks
), j AS (
    SELECT b.banks, b.y0, b.y1, s.n AS n0, s.a AS a0, e.n AS n1, e.a AS a1, e.t AS t
    FROM bounds b
    JOIN per_year s ON s.banks = b.banks AND s.year = b.y0
    JOIN per_year e ON e.banks = b.banks AND e.year = b.y1
    WHERE s.a > 0 AND s.n > 0 AND b.y1 - b.y0 >= 2
)
SELECT banks, t AS bank_type, CAST(y1 - y0 AS INTEGER) AS total_years,
       round(((a1 - a0) / a0 * 100)::DECIMAL(38,9), 2)::DOUBLE AS total_advances_growth_pct,
       round(((n1 - n0) / n0 * 100)::DECIMAL(38,9), 2)::DOUBLE AS total_npa_growth_pct,
       round(((n1 - n0) / n0 - (a1 - a0) / a0)::DECIMAL(38,9), 4)::DOUBLE AS credit_risk_divergence_vector
FROM j
