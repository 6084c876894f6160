WITH incoming AS (
    SELECT geoid, whole_int(time) AS data_year, name, plain_decimal(pctui_pt) AS rate, fetched_at
    FROM payload_data_rows
    WHERE dataset = 'county' AND geoid IS NOT NULL AND data_year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY geoid, data_year ORDER BY fetched_at DESC, payload_id DESC, row_no DESC
    ) = 1
), decided AS (
    SELECT geoid, data_year, s AS stored, i AS offered,
           CASE WHEN s.fetched_at IS NULL THEN 'inserted'
                WHEN i.fetched_at > s.fetched_at THEN 'updated' ELSE 'kept' END AS action
    FROM (SELECT geoid, data_year, name, rate, fetched_at FROM current_counties) s
    FULL JOIN incoming i USING (geoid, data_year)
)
SELECT geoid, data_year, winner.name, winner.rate / 100 AS percent_uninsured, winner.fetched_at,
       action
FROM (SELECT *, if(action = 'kept', stored, offered) AS winner FROM decided)
