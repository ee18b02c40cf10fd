-- uses: clean_with_loads
-- Bank-years filed in more than one report file, first and latest filing compared.
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY banks, year ORDER BY loaded_at, line_id) AS first_rn,
           row_number() OVER (PARTITION BY banks, year ORDER BY loaded_at DESC, line_id DESC) AS last_rn
    FROM clean_with_loads
    WHERE year IS NOT NULL
), groups AS (
    SELECT banks, year, count(DISTINCT report_file) AS files,
           min(loaded_at) AS first_loaded_at, max(loaded_at) AS latest_loaded_at
    FROM ranked GROUP BY banks, year
)
SELECT g.banks, g.year, g.files, g.first_loaded_at, g.latest_loaded_at,
       f.gross_advances AS first_gross_advances, l.gross_advances AS latest_gross_advances,
       f.gross_npas AS first_gross_npas, l.gross_npas AS latest_gross_npas
FROM groups g
JOIN ranked f ON f.banks = g.banks AND f.year = g.year AND f.first_rn = 1
JOIN ranked l ON l.banks = g.banks AND l.year = g.year AND l.last_rn = 1
WHERE g.files >= 2
