-- uses: annotated_report
-- Bank lines only.
SELECT line_id, report_file, banks FROM annotated_report WHERE is_bank_line
