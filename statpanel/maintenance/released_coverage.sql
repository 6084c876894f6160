-- The winning report row of each state and year.
SELECT *, year AS data_year FROM coverage_report_rows
WHERE location != 'United States' AND year BETWEEN 2008 AND 2019
QUALIFY row_number() OVER (
    PARTITION BY location, year ORDER BY fetched_at DESC, file_id DESC, row_no DESC
) = 1
