SELECT state, data_year, coalesce(n_counties, 0) AS n_counties, coalesce(n_unknown, 0) AS n_unknown,
       county_sum, uninsured AS state_count, county_sum - uninsured AS difference
FROM (
    SELECT state, data_year, count(*) AS n_counties, count(*) - count(uninsured) AS n_unknown,
           try_cast(sum(uninsured) AS BIGINT) AS county_sum
    FROM current_counties GROUP BY ALL
)
FULL JOIN (SELECT * FROM current_races WHERE race_desc = 'All Races') USING (state, data_year)
