-- Minimum, exact median, maximum and spread of ratios per segment and year.
SELECT year, bank_type,
       round(min(npa_ratio)::DECIMAL(38,9), 2)::DOUBLE AS floor_minimum,
       round(median(npa_ratio)::DECIMAL(38,9), 2)::DOUBLE AS median_npa_ratio,
       round(max(npa_ratio)::DECIMAL(38,9), 2)::DOUBLE AS ceiling_maximum,
       round((max(npa_ratio) - min(npa_ratio))::DECIMAL(38,9), 2)::DOUBLE AS inter_bank_spread
FROM panel_rows
WHERE year IS NOT NULL AND npa_ratio IS NOT NULL
GROUP BY year, bank_type
