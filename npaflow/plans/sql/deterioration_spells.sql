-- Every longest run of years in which a bank's ratio rose.
WITH yearly AS (
    SELECT banks, year, round(avg(npa_ratio)::DECIMAL(38,9), 4)::DOUBLE AS ratio
    FROM npa_panel WHERE year IS NOT NULL AND npa_ratio IS NOT NULL GROUP BY banks, year
), steps AS (
    SELECT *, row_number() OVER w AS k, lag(year) OVER w AS before_year, lag(ratio) OVER w AS before_ratio,
           max(year) OVER (PARTITION BY banks) AS last_year
    FROM yearly WINDOW w AS (PARTITION BY banks ORDER BY year)
), runs AS (
    -- Rises that follow each other keep the same difference to their number among the rises.
    SELECT *, k - row_number() OVER (PARTITION BY banks ORDER BY year) AS run FROM steps WHERE ratio > before_ratio
)
SELECT banks, CAST(min(before_year) AS INTEGER) AS start_year, CAST(max(year) AS INTEGER) AS end_year, count(*) AS rises,
       min(before_ratio) AS start_npa_ratio, max(ratio) AS end_npa_ratio, max(year) = max(last_year) AS ongoing
FROM runs GROUP BY banks, run
