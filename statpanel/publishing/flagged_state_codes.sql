-- Each combination of a state's row in the expansion report and a code of its name.
SELECT p.batch_id, name AS location, coalesce(cells[2], '0') AS expanded_medicaid, state
FROM report_data_rows p
JOIN (SELECT DISTINCT batch_id, name, state FROM overall_trend WHERE state IS NOT NULL) t
    ON t.batch_id = p.batch_id AND name = cells[1]
WHERE file_name = 'medicaid_expansion_enrollment.csv' AND name != 'United States'
