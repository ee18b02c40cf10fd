-- Per segment: the weighted-minus-simple gap's mean, lowest value and year, and negative years.
WITH g AS (
    SELECT year, bank_type,
           sum(gross_npas) / NULLIF(sum(gross_advances), 0) * 100 - avg(npa_ratio) AS skew
    FROM panel_rows
    WHERE year IS NOT NULL AND gross_npas IS NOT NULL AND gross_advances IS NOT NULL
    GROUP BY year, bank_type
)
SELECT bank_type, count(*) AS years_covered,
       round(avg(skew)::DECIMAL(38,9), 2)::DOUBLE AS mean_variance_skew,
       round(min(skew)::DECIMAL(38,9), 2)::DOUBLE AS min_variance_skew,
       CAST(arg_min(year, (skew, year)) AS INTEGER) AS min_skew_year,
       count_if(skew < 0) AS negative_skew_years
FROM g WHERE skew IS NOT NULL GROUP BY bank_type
