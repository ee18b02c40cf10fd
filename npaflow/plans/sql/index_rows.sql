-- uses: annotated_report
-- Line number of every line within its report file.
SELECT line_id, report_file, CAST(line_no AS BIGINT) AS line_no FROM annotated_report
