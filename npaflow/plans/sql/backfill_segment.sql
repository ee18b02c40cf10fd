-- uses: annotated_report
-- Segment of every line from the next subtotal line of its block.
SELECT line_id, backfill_bank_type AS bank_type FROM annotated_report
