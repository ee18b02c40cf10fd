-- Every report line, cells unchanged.
SELECT line_id, report_file, year, banks, gross_npas, gross_advances, gross_npas_to_gr, loaded_at
FROM npa_report_lines
