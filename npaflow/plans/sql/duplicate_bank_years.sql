-- Bank-years with more than one row, and whether the copies disagree (NULLs equal).
WITH r AS (
    SELECT banks, year, bank_type, gross_npas, gross_advances, npa_ratio, count(*) AS c
    FROM panel_rows GROUP BY ALL
)
SELECT banks, year, sum(c)::BIGINT AS row_count, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM r GROUP BY banks, year HAVING sum(c) > 1
