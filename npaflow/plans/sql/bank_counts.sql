-- Distinct banks, rows and reporting banks per segment and year.
SELECT year, bank_type, count(DISTINCT banks) AS distinct_banks, count(*) AS rows,
       count(DISTINCT CASE WHEN gross_npas IS NOT NULL THEN banks END) AS reporting_banks
FROM panel_rows WHERE year IS NOT NULL GROUP BY year, bank_type
