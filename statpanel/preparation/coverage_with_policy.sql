SELECT c.row_id, location, data_year, p.row_id AS policy_row_id,
       coalesce(expanded_medicaid, '0') AS expanded_medicaid,
       coalesce(total_medicaid_enrollment, '0') AS total_medicaid_enrollment
FROM coverage_rows c
JOIN policy_rows p USING (location)
WHERE location != 'United States'
