-- Anomaly rows with the previous and current NPAs and advances behind the jump.
WITH d AS (
    SELECT *,
           lag(npa_ratio) OVER w AS prev_ratio,
           lag(gross_npas) OVER w AS previous_gross_npas,
           lag(gross_advances) OVER w AS previous_gross_advances
    FROM panel_rows
    WINDOW w AS (PARTITION BY banks ORDER BY year ASC NULLS FIRST, {tie_break})
), d2 AS (
    SELECT *, npa_ratio - prev_ratio AS delta FROM d
), s AS (
    SELECT avg(delta) AS m, var_pop(delta) AS v FROM d2 WHERE delta IS NOT NULL
), z AS (
    SELECT d2.*, (d2.delta - s.m) / CASE WHEN s.v > 0 THEN sqrt(s.v) END AS z FROM d2, s
)
SELECT year, bank_type, banks,
       round(npa_ratio::DECIMAL(38,9), 2)::DOUBLE AS current_npa_ratio,
       round(delta::DECIMAL(38,9), 2)::DOUBLE AS anomalous_jump_basis_points,
       round(z::DECIMAL(38,9), 2)::DOUBLE AS statistical_z_score,
       previous_gross_npas, gross_npas, previous_gross_advances, gross_advances
FROM z
WHERE round(z::DECIMAL(38,9), 2)::DOUBLE >= 1.96
