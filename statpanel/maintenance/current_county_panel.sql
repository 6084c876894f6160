SELECT geoid, data_year, name, state, uninsured AS number_uninsured,
       rate / 100 AS percent_uninsured, fetched_at, n_versions
FROM current_counties
JOIN (SELECT geoid, data_year, count(DISTINCT row_id) AS n_versions FROM county_rows GROUP BY ALL)
    USING (geoid, data_year)
