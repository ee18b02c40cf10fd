-- uses: clean_report
-- The clean panel without lineage columns, as exported to CSV.
SELECT year, bank_type, banks, gross_npas, gross_advances, npa_ratio FROM clean_report
