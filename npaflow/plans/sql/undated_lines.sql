-- uses: annotated_report
-- Bank lines left without a year.
SELECT line_id, report_file, banks, block_marker AS marker_text
FROM annotated_report
WHERE is_bank_line AND filled_year IS NULL
