-- Per segment: widest spread between banks' ratios and its year, latest spread, compression.
WITH g AS (
    SELECT year, bank_type, max(npa_ratio) - min(npa_ratio) AS spread
    FROM panel_rows WHERE year IS NOT NULL AND npa_ratio IS NOT NULL GROUP BY year, bank_type
), s AS (
    SELECT bank_type, arg_max(year, (spread, -year)) AS widest_year, max(spread) AS widest,
           max(year) AS latest_year, arg_max(spread, year) AS latest
    FROM g GROUP BY bank_type
)
SELECT bank_type, CAST(widest_year AS INTEGER) AS widest_year,
       round(widest::DECIMAL(38,9), 2)::DOUBLE AS widest_spread,
       CAST(latest_year AS INTEGER) AS latest_year,
       round(latest::DECIMAL(38,9), 2)::DOUBLE AS latest_spread,
       round((widest - latest)::DECIMAL(38,9), 2)::DOUBLE AS spread_compression
FROM s
