SELECT batch_id, dataset, state, county, category, year, count(*) AS n_rows,
       count(DISTINCT [rate]) > 1 AS conflicting,
       last(payload_id ORDER BY fetched_at, payload_id, row_no) AS latest_payload_id,
       last(rate ORDER BY fetched_at, payload_id, row_no) AS latest_rate
FROM (
    SELECT *, coalesce(race_desc, age_desc) AS category, whole_int(time) AS year,
           plain_decimal(pctui_pt) AS rate
    FROM payload_data_rows
)
WHERE state IS NOT NULL AND year IS NOT NULL AND coalesce(county, category) IS NOT NULL
GROUP BY batch_id, dataset, state, county, category, year
HAVING count(*) > 1
