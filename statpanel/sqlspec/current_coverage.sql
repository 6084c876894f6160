-- The current coverage row of each location and year.
SELECT * FROM coverage_rows
WHERE location IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location, data_year ORDER BY fetched_at DESC, row_id DESC
) = 1
