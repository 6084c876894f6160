SELECT geoid, data_year, rate, rank() OVER (PARTITION BY data_year ORDER BY rate) - 1 AS n_lower,
       (1 + 5 * n_lower // count(*) OVER (PARTITION BY data_year))::INTEGER AS map_class
FROM rated_counties
