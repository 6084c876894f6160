-- The current row of each state, year and race group, with its rate and count as numbers.
SELECT *, plain_decimal(pctui_pt) AS rate, whole_bigint(nui_pt) AS uninsured
FROM race_rows
QUALIFY row_number() OVER (
    PARTITION BY state, data_year, race_desc ORDER BY fetched_at DESC, row_id DESC
) = 1
