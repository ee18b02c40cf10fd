-- Per segment and year over complete rows: plain mean ratio, loan-weighted ratio, their gap.
WITH g AS (
    SELECT year, bank_type, avg(npa_ratio) AS s,
           sum(gross_npas) / NULLIF(sum(gross_advances), 0) * 100 AS w
    FROM panel_rows
    WHERE year IS NOT NULL AND gross_npas IS NOT NULL AND gross_advances IS NOT NULL
    GROUP BY year, bank_type
)
SELECT year, bank_type,
       round(s::DECIMAL(38,9), 2)::DOUBLE AS simple_average_npa_ratio,
       round(w::DECIMAL(38,9), 2)::DOUBLE AS asset_weighted_npa_ratio,
       round((w - s)::DECIMAL(38,9), 2)::DOUBLE AS variance_skew
FROM g
