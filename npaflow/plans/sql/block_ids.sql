-- uses: annotated_report
-- Year block of every line: markers seen so far in its file.
SELECT line_id, report_file, CAST(block_id AS BIGINT) AS block_id FROM annotated_report
