-- Per segment: peak weighted ratio, the low before it, and the latest value, with years.
WITH g AS (
    SELECT year, bank_type, sum(gross_npas) / NULLIF(sum(gross_advances), 0) * 100 AS w
    FROM panel_rows
    WHERE year IS NOT NULL AND gross_npas IS NOT NULL AND gross_advances IS NOT NULL
    GROUP BY year, bank_type
), s AS (SELECT * FROM g WHERE w IS NOT NULL),
p AS (
    SELECT bank_type, arg_max(year, (w, -year)) AS peak_year, max(w) AS peak,
           max(year) AS latest_year, arg_max(w, year) AS latest
    FROM s GROUP BY bank_type
), t AS (
    SELECT s.bank_type, arg_min(s.year, (s.w, s.year)) AS trough_year, min(s.w) AS trough
    FROM s JOIN p ON s.bank_type = p.bank_type WHERE s.year < p.peak_year GROUP BY s.bank_type
)
SELECT p.bank_type, CAST(peak_year AS INTEGER) AS peak_year,
       round(peak::DECIMAL(38,9), 2)::DOUBLE AS peak_weighted_npa_ratio,
       CAST(trough_year AS INTEGER) AS trough_year_before_peak,
       round(trough::DECIMAL(38,9), 2)::DOUBLE AS trough_weighted_npa_ratio,
       CAST(latest_year AS INTEGER) AS latest_year,
       round(latest::DECIMAL(38,9), 2)::DOUBLE AS latest_weighted_npa_ratio
FROM p LEFT JOIN t ON p.bank_type = t.bank_type
