-- uses: annotated_report
-- Per report file: load time, line counts by kind and years covered.
SELECT report_file,
       max(loaded_at) AS loaded_at,
       count(*) AS total_lines,
       count_if(is_bank_line) AS bank_lines,
       count(*) - count_if(is_bank_line) AS dropped_lines,
       count_if(is_bank_line AND filled_year IS NULL) AS undated_bank_lines,
       count_if(is_bank_line AND gross_npas_value IS NULL) AS null_npa_lines,
       min(CASE WHEN is_bank_line THEN filled_year END) AS first_year,
       max(CASE WHEN is_bank_line THEN filled_year END) AS last_year
FROM annotated_report
GROUP BY report_file
