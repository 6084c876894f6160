SELECT state, data_year,
       (row_number() OVER (PARTITION BY state, data_year ORDER BY rate DESC, geoid))::INTEGER
           AS place,
       geoid, name, rate, count(*) OVER (PARTITION BY state, data_year) AS n_counties
FROM rated_counties
QUALIFY place <= 5
