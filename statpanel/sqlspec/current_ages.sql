-- The years of the current row of each location and age report.
SELECT DISTINCT * FROM age_figures_by_year
WHERE row_id IN (
    SELECT arg_max(row_id, (fetched_at, row_id)) FROM age_rows
    WHERE location IS NOT NULL GROUP BY location, report
)
