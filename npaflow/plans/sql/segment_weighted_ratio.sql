-- Per segment and year over complete rows: sums and the loan-weighted ratio.
SELECT year, bank_type, count(*) AS bank_rows,
       sum(gross_npas) AS total_gross_npas, sum(gross_advances) AS total_gross_advances,
       round((sum(gross_npas) / NULLIF(sum(gross_advances), 0) * 100)::DECIMAL(38,9), 2)::DOUBLE AS weighted_npa_ratio
FROM panel_rows
WHERE year IS NOT NULL AND gross_npas IS NOT NULL AND gross_advances IS NOT NULL
GROUP BY year, bank_type
