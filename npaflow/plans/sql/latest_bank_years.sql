-- uses: clean_with_loads
-- One row per bank and year: the latest load wins, then the greatest line.
SELECT line_id, report_file, year, bank_type, banks, gross_npas, gross_advances, npa_ratio, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY banks, year ORDER BY loaded_at DESC, line_id DESC) AS rn
    FROM clean_with_loads
)
WHERE rn = 1
