SELECT state, data_year, count(*) AS n_counties, median(rate) AS median_rate,
       CASE WHEN sum(rate) > 0
            THEN round((2 * sum(place * rate) / sum(rate) - count(*) - 1) / count(*), 9)
       END AS gini,
       min(rate) FILTER (total > 0 AND 2 * at_or_below >= total) AS weighted_median
FROM (
    SELECT state, data_year, rate, row_number() OVER by_rate AS place,
           sum(weight) OVER by_rate AS at_or_below,
           sum(weight) OVER (PARTITION BY state, data_year) AS total
    FROM (SELECT *, if(uninsured > 0, uninsured, 0) AS weight FROM rated_counties)
    WINDOW by_rate AS (PARTITION BY state, data_year ORDER BY rate)
)
GROUP BY state, data_year
