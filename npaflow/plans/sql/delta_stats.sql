-- Count, mean, population variance and both sigma readings of all non-NULL ratio changes.
WITH d AS (
    SELECT npa_ratio - lag(npa_ratio) OVER (PARTITION BY banks ORDER BY year ASC NULLS FIRST, {tie_break}) AS delta
    FROM panel_rows
), s AS (
    SELECT count(delta) AS c, avg(delta) AS m, var_pop(delta) AS v FROM d
)
SELECT c AS delta_count,
       round(m::DECIMAL(38,9), 4)::DOUBLE AS mean_delta,
       round(v::DECIMAL(38,9), 4)::DOUBLE AS variance_delta,
       round((CASE WHEN v > 0 THEN sqrt(v) END)::DECIMAL(38,9), 4)::DOUBLE AS sigma_sqrt,
       round((CASE WHEN v > 0 THEN exp(0.5 * log10(v)) END)::DECIMAL(38,9), 4)::DOUBLE AS sigma_log10
FROM s
