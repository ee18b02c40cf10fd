-- Each bank's ratio change from its previous kept row beside its segment's weighted-ratio change.
WITH g AS (
    SELECT year, bank_type, sum(gross_npas) / NULLIF(sum(gross_advances), 0) * 100 AS w
    FROM panel_rows
    WHERE year IS NOT NULL AND gross_npas IS NOT NULL AND gross_advances IS NOT NULL
    GROUP BY year, bank_type
), s AS (
    SELECT *, w - lag(w) OVER (PARTITION BY bank_type ORDER BY year) AS wc FROM g
), kept AS (
    SELECT p.*, s.w, s.wc FROM panel_rows p JOIN s ON p.year = s.year AND p.bank_type = s.bank_type
), lagged AS (
    SELECT *, npa_ratio - lag(npa_ratio) OVER (PARTITION BY banks ORDER BY year ASC NULLS FIRST, {tie_break}) AS bc
    FROM kept
)
SELECT year, bank_type, banks,
       round(npa_ratio::DECIMAL(38,9), 2)::DOUBLE AS bank_npa_ratio,
       round(bc::DECIMAL(38,9), 2)::DOUBLE AS bank_yoy_basis_point_change,
       round(w::DECIMAL(38,9), 2)::DOUBLE AS segment_weighted_npa_ratio,
       round(wc::DECIMAL(38,9), 2)::DOUBLE AS segment_yoy_basis_point_change
FROM lagged
