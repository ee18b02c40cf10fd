-- uses: clean_report
-- The clean panel keeping the first line of every bank and year.
SELECT line_id, report_file, year, bank_type, banks, gross_npas, gross_advances, npa_ratio
FROM (
    SELECT *, row_number() OVER (PARTITION BY banks, year ORDER BY line_id) AS rn
    FROM clean_report
)
WHERE rn = 1
