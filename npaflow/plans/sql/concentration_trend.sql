-- Per year: share of system NPAs held by the top five, with peak and low years marked.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year
               ORDER BY gross_npas DESC NULLS LAST, banks ASC NULLS FIRST, {top_tie_break}) AS risk_rank
    FROM panel_rows WHERE year IS NOT NULL
), held AS (
    SELECT year, coalesce(sum(gross_npas), 0) AS held FROM ranked WHERE risk_rank <= 5 GROUP BY year
), totals AS (
    SELECT year, sum(gross_npas) AS total FROM panel_rows WHERE year IS NOT NULL GROUP BY year
), shares AS (
    SELECT h.year, round((h.held / NULLIF(t.total, 0) * 100)::DECIMAL(38,9), 2)::DOUBLE AS top_n_share_pct
    FROM held h JOIN totals t ON h.year = t.year
), marks AS (
    SELECT arg_max(year, (top_n_share_pct, -year)) AS peak, arg_min(year, (top_n_share_pct, year)) AS low
    FROM shares WHERE top_n_share_pct IS NOT NULL
)
SELECT year, top_n_share_pct, coalesce(year = peak, false) AS is_peak, coalesce(year = low, false) AS is_low
FROM shares, marks
