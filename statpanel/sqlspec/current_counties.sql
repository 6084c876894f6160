-- The current row of each county and year, with its rate and count as numbers.
SELECT *, plain_decimal(pctui_pt) AS rate, whole_bigint(nui_pt) AS uninsured
FROM county_rows
QUALIFY row_number() OVER (PARTITION BY geoid, data_year ORDER BY fetched_at DESC, row_id DESC) = 1
