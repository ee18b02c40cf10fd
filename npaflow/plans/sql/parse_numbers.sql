-- uses: annotated_report
-- Parsed amounts and ratio of every line.
SELECT line_id, gross_npas_value AS gross_npas, gross_advances_value AS gross_advances, npa_ratio_value AS npa_ratio
FROM annotated_report
