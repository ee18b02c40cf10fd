-- System-wide NPAs and advances per year with row counts.
SELECT year, sum(gross_npas) AS system_gross_npas, sum(gross_advances) AS system_gross_advances,
       count(*) AS rows, count(gross_npas) AS npa_rows
FROM panel_rows WHERE year IS NOT NULL GROUP BY year
