-- uses: annotated_report
-- Bank lines of the report as the typed panel, segments from the next subtotal line.
SELECT line_id, report_file, filled_year AS year, backfill_bank_type AS bank_type, display_name AS banks,
       gross_npas_value AS gross_npas, gross_advances_value AS gross_advances, npa_ratio_value AS npa_ratio
FROM annotated_report
WHERE is_bank_line
