-- Weighted ratio per segment and year and its change from the segment's previous year.
WITH g AS (
    SELECT year, bank_type, sum(gross_npas) / NULLIF(sum(gross_advances), 0) * 100 AS w
    FROM panel_rows
    WHERE year IS NOT NULL AND gross_npas IS NOT NULL AND gross_advances IS NOT NULL
    GROUP BY year, bank_type
)
SELECT year, bank_type,
       round(w::DECIMAL(38,9), 2)::DOUBLE AS segment_weighted_npa_ratio,
       round((w - lag(w) OVER (PARTITION BY bank_type ORDER BY year))::DECIMAL(38,9), 2)::DOUBLE AS segment_yoy_basis_point_change
FROM g
