-- Each row's share of its year's system NPAs and of system lending.
WITH t AS (
    SELECT year, sum(gross_npas) AS tn, sum(gross_advances) AS ta FROM panel_rows WHERE year IS NOT NULL GROUP BY year
)
SELECT p.year, p.bank_type, p.banks,
       round((p.gross_npas / NULLIF(t.tn, 0) * 100)::DECIMAL(38,9), 2)::DOUBLE AS npa_share_pct,
       round((p.gross_advances / NULLIF(t.ta, 0) * 100)::DECIMAL(38,9), 2)::DOUBLE AS advances_share_pct
FROM panel_rows p JOIN t ON p.year = t.year
