-- Per year, the largest NPA holders up to the one with whom half of the system's NPAs are reached.
WITH ranked AS (
    SELECT *, row_number() OVER by_size AS risk_rank,
           coalesce(sum(gross_npas) OVER (by_size ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS held,
           sum(gross_npas) OVER (PARTITION BY year) AS total
    FROM panel_rows WHERE year IS NOT NULL
    WINDOW by_size AS (PARTITION BY year ORDER BY gross_npas DESC NULLS LAST, banks ASC NULLS FIRST, {top_tie_break})
)
SELECT year, CAST(risk_rank AS INTEGER) AS risk_rank, banks, bank_type, gross_npas,
       round((gross_npas / total * 100)::DECIMAL(38,9), 2)::DOUBLE AS individual_share_of_system_npa,
       round((held / total * 100)::DECIMAL(38,9), 2)::DOUBLE AS cumulative_top_n_concentration_pct
FROM ranked
WHERE total > 0 AND held - coalesce(gross_npas, 0) < (0.5 - 1e-9) * total
