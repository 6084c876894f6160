SELECT geoid, count(*)::INTEGER AS n_years, round(any_value(b), 9) AS slope,
       round(any_value(a), 9) AS level_2008,
       round(sqrt(avg((rate - a - b * (data_year - 2008)) ** 2)), 5) AS rmse
FROM rated_counties
JOIN (
    SELECT geoid, regr_intercept(rate, data_year - 2008) AS a, regr_slope(rate, data_year) AS b
    FROM rated_counties GROUP BY geoid HAVING count(*) >= 3
) USING (geoid)
GROUP BY geoid
