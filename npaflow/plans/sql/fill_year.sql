-- uses: annotated_report
-- Year of every line, copied down from its block's marker.
SELECT line_id, report_file, filled_year AS year FROM annotated_report
