-- uses: annotated_report
-- Every control line beside the sum of the bank lines it covers.
WITH marked AS (
    SELECT *, name_key IN ('public sector banks', 'private sector banks', 'small finance banks', 'foreign banks') AS is_subtotal,
           name_key = 'all scheduled commercial banks' AS is_total
    FROM annotated_report
), controls AS (
    SELECT *, max(CASE WHEN is_subtotal THEN line_id END) OVER (
               PARTITION BY report_file, block_id ORDER BY line_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_subtotal
    FROM marked
), covered AS (
    SELECT c.line_id, count(b.line_id) AS bank_lines, sum(b.gross_npas_value) AS npas, sum(b.gross_advances_value) AS advances
    FROM controls c LEFT JOIN marked b
      ON b.report_file = c.report_file AND b.block_id = c.block_id AND b.is_bank_line AND b.line_id < c.line_id
     AND (c.is_total OR c.last_subtotal IS NULL OR b.line_id > c.last_subtotal)
    WHERE c.is_subtotal OR c.is_total
    GROUP BY c.line_id
)
SELECT c.line_id, c.report_file, c.filled_year AS year, upper(c.name_key) AS label, s.bank_lines,
       round(c.gross_npas_value::DECIMAL(38,9), 2)::DOUBLE AS reported_npas,
       round(s.npas::DECIMAL(38,9), 2)::DOUBLE AS summed_npas,
       round((c.gross_npas_value - s.npas)::DECIMAL(38,9), 2)::DOUBLE AS npas_gap,
       round(c.gross_advances_value::DECIMAL(38,9), 2)::DOUBLE AS reported_advances,
       round(s.advances::DECIMAL(38,9), 2)::DOUBLE AS summed_advances,
       round((c.gross_advances_value - s.advances)::DECIMAL(38,9), 2)::DOUBLE AS advances_gap
FROM controls c JOIN covered s USING (line_id)
