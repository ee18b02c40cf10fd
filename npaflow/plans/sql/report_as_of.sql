-- uses: clean_with_loads
-- Weighted ratios of the latest filings before a cutoff, and of all.
WITH dated AS (
    SELECT *, loaded_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' AS late FROM clean_with_loads
), latest AS (
    SELECT 'current' AS panel, * FROM dated
    QUALIFY row_number() OVER (PARTITION BY banks, year ORDER BY loaded_at DESC, line_id DESC) = 1
    UNION ALL
    SELECT 'earlier' AS panel, * FROM dated WHERE NOT late
    QUALIFY row_number() OVER (PARTITION BY banks, year ORDER BY loaded_at DESC, line_id DESC) = 1
), ratios AS (
    SELECT year, bank_type,
           sum(gross_npas) FILTER (panel = 'earlier') / nullif(sum(gross_advances) FILTER (panel = 'earlier'), 0) * 100 AS earlier,
           sum(gross_npas) FILTER (panel = 'current') / nullif(sum(gross_advances) FILTER (panel = 'current'), 0) * 100 AS now,
           count(*) FILTER (panel = 'current' AND late) AS late_rows
    FROM latest WHERE year IS NOT NULL AND gross_npas IS NOT NULL AND gross_advances IS NOT NULL
    GROUP BY year, bank_type
)
SELECT year, bank_type,
       round(earlier::DECIMAL(38,9), 4)::DOUBLE AS earlier_npa_ratio,
       round(now::DECIMAL(38,9), 4)::DOUBLE AS current_npa_ratio,
       round((now - earlier)::DECIMAL(38,9), 4)::DOUBLE AS ratio_change,
       late_rows
FROM ratios
