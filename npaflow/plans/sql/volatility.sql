-- Coefficient of variation of each bank's ratios (sigma as the square root of the variance).
WITH g AS (
    SELECT banks, arg_max(bank_type, (coalesce(year, -2147483648), year IS NOT NULL, bank_type)) AS bank_type,
           count(*) AS n, avg(npa_ratio) AS m, var_pop(npa_ratio) AS v
    FROM panel_rows WHERE npa_ratio IS NOT NULL GROUP BY banks
)
SELECT banks, bank_type, n AS reporting_years,
       round(m::DECIMAL(38,9), 2)::DOUBLE AS historical_mean_npa,
       round(v::DECIMAL(38,9), 4)::DOUBLE AS npa_variance,
       round((CASE WHEN v > 0 THEN sqrt(v) END / m)::DECIMAL(38,9), 4)::DOUBLE AS coefficient_of_variation
FROM g WHERE n >= 3 AND m > 0
