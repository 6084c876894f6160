SELECT row_id, geoid, data_year, fetched_at,
       lag(rate) OVER (PARTITION BY geoid, data_year ORDER BY fetched_at, row_id) AS old_rate,
       rate AS new_rate, round(new_rate - old_rate, 9) AS change
FROM (SELECT DISTINCT *, plain_decimal(pctui_pt) AS rate FROM county_rows)
WHERE rate IS NOT NULL
QUALIFY abs(change) >= 2
