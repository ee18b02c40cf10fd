-- Rows whose ratio rise scores z >= 1.96 (rounded, one-sided) against all banks' changes.
WITH d AS (
    SELECT *, npa_ratio - lag(npa_ratio) OVER (PARTITION BY banks ORDER BY year ASC NULLS FIRST, {tie_break}) AS delta
    FROM panel_rows
), s AS (
    SELECT avg(delta) AS m, var_pop(delta) AS v FROM d WHERE delta IS NOT NULL
), z AS (
    SELECT d.*, (d.delta - s.m) / CASE WHEN s.v > 0 THEN {sigma} END AS z FROM d, s
)
SELECT year, bank_type, banks,
       round(npa_ratio::DECIMAL(38,9), 2)::DOUBLE AS current_npa_ratio,
       round(delta::DECIMAL(38,9), 2)::DOUBLE AS anomalous_jump_basis_points,
       round(z::DECIMAL(38,9), 2)::DOUBLE AS statistical_z_score
FROM z
WHERE round(z::DECIMAL(38,9), 2)::DOUBLE >= 1.96
