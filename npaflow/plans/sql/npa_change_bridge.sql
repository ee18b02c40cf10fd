-- The parts of each segment's change in bad loans since its previous year.
WITH b AS (
    SELECT year, bank_type, banks, max(gross_npas) AS n, max(gross_advances) AS a
    FROM npa_panel WHERE year IS NOT NULL GROUP BY ALL
    HAVING max(gross_npas) IS NOT NULL AND max(gross_advances) > 0
), years AS (
    SELECT year, bank_type, lag(year) OVER (PARTITION BY bank_type ORDER BY year) AS previous
    FROM (SELECT DISTINCT year, bank_type FROM b)
), pairs AS (
    SELECT y.year, y.bank_type, c.n, c.a, NULL::DOUBLE AS n0, NULL::DOUBLE AS a0
    FROM years y JOIN b c ON c.year = y.year AND c.bank_type = y.bank_type
    WHERE y.previous IS NOT NULL AND NOT EXISTS (FROM b p WHERE p.year = y.previous AND p.bank_type = y.bank_type AND p.banks = c.banks)
    UNION ALL
    SELECT y.year, y.bank_type, c.n, c.a, p.n, p.a
    FROM years y JOIN b p ON p.year = y.previous AND p.bank_type = y.bank_type
    LEFT JOIN b c ON c.year = y.year AND c.bank_type = y.bank_type AND c.banks = p.banks
)
SELECT year, bank_type,
       round(coalesce(sum(n0), 0)::DECIMAL(38,9), 2)::DOUBLE AS opening_npas,
       round(coalesce(sum((a - a0) * n0 / a0), 0)::DECIMAL(38,9), 2)::DOUBLE AS book_effect,
       round(coalesce(sum((n / a - n0 / a0) * a), 0)::DECIMAL(38,9), 2)::DOUBLE AS ratio_effect,
       round(coalesce(sum(n) FILTER (n0 IS NULL), 0)::DECIMAL(38,9), 2)::DOUBLE AS started_npas,
       round(coalesce(sum(n0) FILTER (n IS NULL), 0)::DECIMAL(38,9), 2)::DOUBLE AS stopped_npas,
       round(coalesce(sum(n), 0)::DECIMAL(38,9), 2)::DOUBLE AS closing_npas
FROM pairs GROUP BY year, bank_type
