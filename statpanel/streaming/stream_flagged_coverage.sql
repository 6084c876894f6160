SELECT DISTINCT c.row_id, location, data_year, plain_decimal(c.medicaid) AS medicaid,
       plain_decimal(c.uninsured) AS uninsured, p.row_id IS NOT NULL AS matched,
       if(p.row_id IS NULL, NULL, coalesce(p.expanded_medicaid, '0')) AS expanded_medicaid
FROM coverage_rows c
LEFT JOIN current_policy p USING (location)
WHERE location IS DISTINCT FROM 'United States'
