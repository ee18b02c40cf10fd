-- uses: annotated_report
-- Bank lines whose name-rule segment differs from the following subtotal's label.
SELECT line_id, report_file, filled_year AS year, display_name AS banks, rule_bank_type, backfill_bank_type
FROM annotated_report
WHERE is_bank_line AND (backfill_bank_type IS NULL OR rule_bank_type <> backfill_bank_type)
