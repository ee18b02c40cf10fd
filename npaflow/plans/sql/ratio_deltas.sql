-- Every row with its bank's previous ratio and the change.
SELECT year, bank_type, banks, npa_ratio, prev AS previous_npa_ratio, npa_ratio - prev AS delta
FROM (
    SELECT *, lag(npa_ratio) OVER (PARTITION BY banks ORDER BY year ASC NULLS FIRST, {tie_break}) AS prev
    FROM panel_rows
)
