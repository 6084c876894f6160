-- The data rows of the coverage reports of any year, as text.
SELECT file_id, batch_id, fetched_at, row_no, try_cast(file_name[19:22] AS INTEGER) AS year,
       cell_headed('Location') AS location, cell_headed('Employer') AS employer,
       cell_headed('Non-Group') AS non_group, cell_headed('Medicaid') AS medicaid,
       cell_headed('Medicare') AS medicare, cell_headed('Military') AS military,
       cell_headed('Uninsured') AS uninsured, cell_headed('Total') AS total,
       cell_headed('Footnotes') AS footnotes
FROM report_data_rows
WHERE regexp_full_match(file_name, 'coverage_by_state_\d{4}\.csv')
