-- The five largest NPA holders per year with own and cumulative share of system NPAs.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year
               ORDER BY gross_npas DESC NULLS LAST, banks ASC NULLS FIRST, {top_tie_break}) AS risk_rank
    FROM panel_rows WHERE year IS NOT NULL
), totals AS (
    SELECT year, sum(gross_npas) AS total FROM panel_rows WHERE year IS NOT NULL GROUP BY year
), top AS (
    SELECT *, coalesce(sum(gross_npas) OVER (PARTITION BY year ORDER BY risk_rank
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS cum
    FROM ranked WHERE risk_rank <= 5
)
SELECT t.year, CAST(t.risk_rank AS INTEGER) AS risk_rank, t.banks, t.bank_type, t.gross_npas,
       round((t.gross_npas / NULLIF(o.total, 0) * 100)::DECIMAL(38,9), 2)::DOUBLE AS individual_share_of_system_npa,
       round((t.cum / NULLIF(o.total, 0) * 100)::DECIMAL(38,9), 2)::DOUBLE AS cumulative_top_n_concentration_pct
FROM top t JOIN totals o ON t.year = o.year
