-- The periods of the current income limits of each location.
SELECT DISTINCT * FROM limits_by_period
WHERE row_id IN (
    SELECT arg_max(row_id, (fetched_at, row_id)) FROM limit_rows
    WHERE location IS NOT NULL GROUP BY location
)
