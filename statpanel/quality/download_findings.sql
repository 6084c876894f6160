WITH inputs AS (
    SELECT batch_id, 'payload' AS kind, payload_id AS input_id, dataset AS name,
           records[1] AS header
    FROM parsed_payloads
    WHERE dataset IN ('race', 'age', 'county')
    UNION ALL
    SELECT f.batch_id, 'report', f.file_id, f.file_name, texts
    FROM report_files f LEFT JOIN counted_report_lines h ON h.file_id = f.file_id AND row_no = 0
    WHERE regexp_full_match(f.file_name, 'coverage_by_state_20(08|09|1\d)\.csv') OR f.file_name IN (
        'medicaid_expansion_enrollment.csv', 'uninsured_by_fpl_2018.csv',
        'medicaid_age_percent.csv', 'medicaid_age_number.csv', 'uninsured_by_age_2008_2019.csv',
        'medicaid_parents_income_eligibility.csv'
    )
), needed AS (
    SELECT *, unnest(CASE
        WHEN name = 'county'
            THEN ['NAME', 'GEOID', 'STABREV', 'PCTUI_PT', 'time', 'state', 'county']
        WHEN kind = 'payload' THEN ['NAME', 'STABREV', 'NUI_PT', 'PCTUI_PT', upper(name) || 'CAT',
                                    upper(name) || '_DESC', 'time', 'state']
        WHEN name LIKE 'coverage%' THEN ['Location', 'Employer', 'Non-Group', 'Medicaid',
                                         'Medicare', 'Military', 'Uninsured', 'Total']
        WHEN name LIKE '%fpl%'
            THEN ['Location', 'Under 100%', '100-199%', '200-399%', '400%+', 'Total']
        WHEN name NOT LIKE '%expansion%' THEN ['Location']
    END) AS column_name
    FROM inputs
), data AS (
    SELECT 'payload' AS kind, payload_id AS input_id,
           generate_subscripts(records, 1)::INTEGER - 1 AS row_no, unnest(records) AS cells
    FROM parsed_payloads
    UNION ALL
    SELECT 'report', file_id, row_no, cells FROM report_data_rows
), placed AS (
    SELECT *, unnest(header) AS column_name, generate_subscripts(header, 1) AS place
    FROM inputs JOIN data USING (kind, input_id)
    WHERE row_no > 0
)
SELECT batch_id, kind, input_id, 'junk' AS problem, row_no, column_name, cells[place] AS cell
FROM placed
WHERE place = list_position(header, column_name)
  AND CASE WHEN kind = 'payload' THEN column_name IN ('NUI_PT', 'PCTUI_PT', 'time')
           WHEN name LIKE '%expansion%' THEN place BETWEEN 3 AND 6
           ELSE column_name NOT IN ('Location', 'Footnotes') END
  AND plain_decimal(cell) IS NULL AND trim(cell, ' ') NOT IN ('', 'N/A', 'NaN') AND cell != '<.01'
UNION ALL
SELECT batch_id, kind, input_id, 'absent', NULL, column_name, NULL
FROM needed WHERE NOT list_contains(header, column_name)
UNION ALL
SELECT batch_id, kind, input_id, 'unreadable', NULL, NULL, NULL FROM inputs WHERE header IS NULL
