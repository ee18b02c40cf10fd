-- Every report line with its block, filled year, names, segments and parsed numbers.
WITH base AS (
    SELECT *,
           CASE WHEN trim(year, ' ') <> '' THEN trim(year, ' ') END AS marker,
           lower(trim(banks, ' ')) AS name_key,
           upper(substr(trim(banks, ' '), 1, 1)) || lower(substr(trim(banks, ' '), 2)) AS display_name
    FROM npa_report_lines
), blocks AS (
    SELECT *,
           row_number() OVER (PARTITION BY report_file ORDER BY line_id) AS line_no,
           count(marker) OVER (PARTITION BY report_file ORDER BY line_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_id
    FROM base
), marked AS (
    SELECT *,
           max(marker) OVER (PARTITION BY report_file, block_id) AS block_marker,
           CASE name_key
               WHEN 'public sector banks' THEN 'PUBLIC SECTOR BANKS'
               WHEN 'private sector banks' THEN 'PRIVATE SECTOR BANKS'
               WHEN 'small finance banks' THEN 'SMALL FINANCE BANKS'
               WHEN 'foreign banks' THEN 'FOREIGN BANKS'
           END AS subtotal
    FROM blocks
), cells AS (
    SELECT *,
           replace(replace(gross_npas, ',', ''), ' ', '') AS s_npas,
           replace(replace(gross_advances, ',', ''), ' ', '') AS s_adv,
           replace(replace(gross_npas_to_gr, ',', ''), ' ', '') AS s_ratio
    FROM marked
)
SELECT line_id, report_file, year, banks, gross_npas, gross_advances, gross_npas_to_gr, loaded_at,
       line_no, block_id, block_marker, name_key, display_name,
       TRY_CAST(NULLIF(regexp_extract(block_marker, '^([0-9]+)', 1), '') AS INTEGER) AS filled_year,
       CASE
           WHEN starts_with(name_key, 'state bank') OR starts_with(name_key, 'canara')
             OR starts_with(name_key, 'central bank') OR starts_with(name_key, 'indian bank')
             OR starts_with(name_key, 'punjab') OR starts_with(name_key, 'uco bank')
             OR starts_with(name_key, 'union bank') OR starts_with(name_key, 'united bank')
             OR starts_with(name_key, 'corporation bank') OR starts_with(name_key, 'dena bank')
             OR starts_with(name_key, 'oriental bank') OR starts_with(name_key, 'syndicate bank')
             OR starts_with(name_key, 'vijaya bank') OR starts_with(name_key, 'allahabad bank')
             OR starts_with(name_key, 'andhra bank') OR starts_with(name_key, 'bharatiya mahila')
             OR ends_with(name_key, 'of baroda')
             OR contains(name_key, 'of india') OR contains(name_key, 'maharashtra')
             OR contains(name_key, 'overseas bank')
             THEN 'PUBLIC SECTOR BANKS'
           WHEN contains(name_key, 'axis bank') OR contains(name_key, 'bandhan')
             OR contains(name_key, 'city union') OR contains(name_key, 'csb bank')
             OR contains(name_key, 'dcb bank') OR contains(name_key, 'dhanlaxmi')
             OR contains(name_key, 'federal bank') OR contains(name_key, 'hdfc bank')
             OR contains(name_key, 'icici bank') OR contains(name_key, 'idbi bank')
             OR contains(name_key, 'idfc') OR contains(name_key, 'indusind')
             OR contains(name_key, 'jammu') OR contains(name_key, 'karnataka')
             OR contains(name_key, 'karur vysya') OR contains(name_key, 'kotak mahindra')
             OR contains(name_key, 'nainital') OR contains(name_key, 'rbl bank')
             OR contains(name_key, 'south indian') OR contains(name_key, 'tamilnad mercantile')
             OR contains(name_key, 'yes bank') OR contains(name_key, 'lakshmi vilas')
             THEN 'PRIVATE SECTOR BANKS'
           WHEN contains(name_key, 'small finance') THEN 'SMALL FINANCE BANKS'
           ELSE 'FOREIGN BANKS'
       END AS rule_bank_type,
       first_value(subtotal IGNORE NULLS) OVER (
           PARTITION BY report_file, block_id ORDER BY line_id
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS backfill_bank_type,
       coalesce(NOT (name_key IS NULL OR name_key = ''
           OR contains(name_key, 'all scheduled commercial banks')
           OR contains(name_key, 'public sector banks') OR contains(name_key, 'private sector banks')
           OR contains(name_key, 'small finance banks') OR contains(name_key, 'foreign banks')
           OR contains(name_key, 'nationalised banks') OR contains(name_key, 'source:')
           OR contains(name_key, 'mergers')), false) AS is_bank_line,
       CASE WHEN gross_npas IS NULL OR trim(gross_npas, ' ') IN ('-', '', '0', '0.0') THEN NULL
            WHEN NOT regexp_matches(s_npas, '[0-9]') THEN NULL
            WHEN regexp_extract(s_npas, '^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) <> ''
                THEN TRY_CAST(regexp_extract(s_npas, '^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE)
            ELSE 0.0 END AS gross_npas_value,
       CASE WHEN gross_advances IS NULL OR trim(gross_advances, ' ') IN ('-', '', '0', '0.0') THEN NULL
            WHEN NOT regexp_matches(s_adv, '[0-9]') THEN NULL
            WHEN regexp_extract(s_adv, '^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) <> ''
                THEN TRY_CAST(regexp_extract(s_adv, '^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE)
            ELSE 0.0 END AS gross_advances_value,
       CASE WHEN gross_npas_to_gr IS NULL OR trim(gross_npas_to_gr, ' ') IN ('-', '', '0', '0.0') THEN NULL
            WHEN NOT regexp_matches(s_ratio, '[0-9]') THEN NULL
            WHEN regexp_extract(s_ratio, '^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) <> ''
                THEN TRY_CAST(regexp_extract(s_ratio, '^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE)
            ELSE 0.0 END AS npa_ratio_value
FROM cells
