WITH known AS (
    SELECT * FROM (
        SELECT *, unnest([DATE '2016-01-01', DATE '2018-01-01', DATE '2020-01-01']) AS as_of
        FROM race_rows WHERE race_desc = 'All Races'
    )
    WHERE fetched_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, state, data_year ORDER BY fetched_at DESC, row_id DESC
    ) = 1
)
SELECT as_of, state, data_year, known.name,
       plain_decimal(known.pctui_pt) / 100 AS percent_uninsured,
       rate / 100 AS percent_now, percent_uninsured IS DISTINCT FROM percent_now AS revised
FROM known
JOIN current_races USING (state, data_year, race_desc)
