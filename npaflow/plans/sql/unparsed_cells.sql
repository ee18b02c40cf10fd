-- uses: annotated_report
-- Number cells of bank lines that are neither a number nor a not-reported token.
WITH cells AS (
    SELECT line_id, report_file, 'gross_npas' AS column_name, gross_npas AS cell_text FROM annotated_report WHERE is_bank_line
    UNION ALL
    SELECT line_id, report_file, 'gross_advances', gross_advances FROM annotated_report WHERE is_bank_line
    UNION ALL
    SELECT line_id, report_file, 'gross_npas_to_gr', gross_npas_to_gr FROM annotated_report WHERE is_bank_line
), judged AS (
    SELECT *, replace(replace(cell_text, ',', ''), ' ', '') AS s FROM cells
    WHERE cell_text IS NOT NULL AND trim(cell_text, ' ') NOT IN ('-', '', '0', '0.0')
)
SELECT line_id, column_name, report_file, cell_text,
       CASE WHEN regexp_matches(s, '[0-9]') THEN 0.0 END AS parsed_value
FROM judged
WHERE NOT regexp_matches(s, '[0-9]')
   OR regexp_extract(s, '^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) = ''
