-- Typed rows of the panel export that fit the panel schema.
WITH t AS (
    SELECT export_row, trim(year, ' ') AS y, trim(bank_type, ' ') AS bt, trim(banks, ' ') AS b,
           trim(gross_npas, ' ') AS n, trim(gross_advances, ' ') AS a, trim(npa_ratio, ' ') AS r
    FROM npa_export_cells
)
SELECT export_row, CAST(y AS INTEGER) AS year, bt AS bank_type, b AS banks,
       CAST(NULLIF(n, '') AS DOUBLE) AS gross_npas, CAST(NULLIF(a, '') AS DOUBLE) AS gross_advances,
       CAST(NULLIF(r, '') AS DOUBLE) AS npa_ratio
FROM t
WHERE regexp_full_match(coalesce(y, ''), '[0-9]{4}')
  AND bt IN ('PUBLIC SECTOR BANKS', 'PRIVATE SECTOR BANKS', 'SMALL FINANCE BANKS', 'FOREIGN BANKS')
  AND coalesce(b, '') <> ''
  AND (n IS NULL OR n = '' OR regexp_full_match(n, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
  AND (a IS NULL OR a = '' OR regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
  AND (r IS NULL OR r = '' OR regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
