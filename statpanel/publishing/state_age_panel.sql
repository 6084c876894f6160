SELECT batch_id, file_name[:-5] AS report, location, year, adults, children, total
FROM scan_compound_report
JOIN report_files USING (file_id)
WHERE location IS DISTINCT FROM 'United States' AND file_name IN (
    'medicaid_age_percent.csv', 'medicaid_age_number.csv', 'uninsured_by_age_2008_2019.csv'
)
