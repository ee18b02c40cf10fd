-- uses: annotated_report
-- Segment of every line by the name rules.
SELECT line_id, rule_bank_type AS bank_type FROM annotated_report
