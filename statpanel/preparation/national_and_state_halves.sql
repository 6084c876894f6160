SELECT table_name, row_id, location,
       CASE location WHEN 'United States' THEN 'rollup' ELSE 'detail' END AS half, cell
FROM (
    SELECT 'income_rows' AS table_name, row_id, location, total AS cell FROM income_rows
    UNION ALL SELECT 'policy_rows', row_id, location, total_medicaid_enrollment FROM policy_rows
    UNION ALL SELECT 'coverage_rows', row_id, location, uninsured FROM coverage_rows
)
