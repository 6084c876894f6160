-- The current policy row of each location.
SELECT * FROM policy_rows
WHERE location IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location ORDER BY fetched_at DESC, row_id DESC) = 1
