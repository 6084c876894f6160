SELECT batch_id, file_name, year, unnest(['Adults 19-64', 'Children 0-18', 'Total']) AS age_group,
       unnest([adults, children, total]) AS figure
FROM scan_compound_report
JOIN report_files USING (file_id)
WHERE location = 'United States'
