-- The counties that get a forecast, with their latest rate before 2018.
SELECT geoid, arg_max(rate, data_year) AS last_rate
FROM rated_counties
WHERE data_year < 2018
GROUP BY geoid
