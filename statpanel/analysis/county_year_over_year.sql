SELECT geoid, data_year, rate,
       round(rate - max(rate) OVER (by_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 9)
           AS change,
       (count(*) OVER (by_year RANGE 2 PRECEDING))::INTEGER AS n_window,
       round(avg(rate) OVER (by_year RANGE 2 PRECEDING), 9) AS moving_mean
FROM rated_counties
WINDOW by_year AS (PARTITION BY geoid ORDER BY data_year)
