-- Rows whose reported ratio disagrees with NPAs / advances x 100 by more than 0.01.
WITH r AS (
    SELECT *, gross_npas / gross_advances * 100 AS rec FROM panel_rows
    WHERE npa_ratio IS NOT NULL AND gross_npas IS NOT NULL AND gross_advances > 0
)
SELECT year, bank_type, banks, npa_ratio,
       round(rec::DECIMAL(38,9), 2)::DOUBLE AS recomputed_npa_ratio,
       round((npa_ratio - rec)::DECIMAL(38,9), 2)::DOUBLE AS difference
FROM r
WHERE round(abs(npa_ratio - round(rec::DECIMAL(38,9), 2)::DOUBLE), 9) > 0.01
