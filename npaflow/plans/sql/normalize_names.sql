-- uses: annotated_report
-- Match key and display name of every line.
SELECT line_id, name_key, display_name FROM annotated_report
