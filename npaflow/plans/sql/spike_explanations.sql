-- Rows whose ratio at least doubles from the previous row, with the change in advances and NPAs.
WITH d AS (
    SELECT *,
           lag(npa_ratio) OVER w AS previous_npa_ratio,
           lag(gross_npas) OVER w AS pn,
           lag(gross_advances) OVER w AS pa
    FROM panel_rows
    WINDOW w AS (PARTITION BY banks ORDER BY year ASC NULLS FIRST, {tie_break})
)
SELECT year, bank_type, banks, previous_npa_ratio, npa_ratio,
       round(((gross_advances - pa) / NULLIF(pa, 0) * 100)::DECIMAL(38,9), 2)::DOUBLE AS advances_change_pct,
       round(((gross_npas - pn) / NULLIF(pn, 0) * 100)::DECIMAL(38,9), 2)::DOUBLE AS npa_change_pct
FROM d
WHERE npa_ratio IS NOT NULL AND previous_npa_ratio IS NOT NULL AND previous_npa_ratio > 0
  AND npa_ratio >= 2 * previous_npa_ratio
