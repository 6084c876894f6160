-- The first name of each state code.
SELECT state, name AS location FROM race_rows
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state ORDER BY data_year, row_id) = 1
