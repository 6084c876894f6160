SELECT row_id, location, data_year, employer, medicaid, uninsured FROM coverage_rows
