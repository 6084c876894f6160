SELECT date_trunc('week', fetched_at)::DATE AS week_start, state, count(*) AS n_rows,
       count(*) FILTER (loaded_at > fetched_at + INTERVAL 24 HOURS) AS n_late,
       count(*) FILTER (plain_decimal(pctui_pt) IS NULL) AS n_unrated,
       max(loaded_at) AS last_loaded_at
FROM county_rows
GROUP BY ALL
