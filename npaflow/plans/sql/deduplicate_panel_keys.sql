-- One row per bank and year: the distinct (banks, year) pairs a deduplicated panel holds.
SELECT DISTINCT banks, year FROM panel_rows
