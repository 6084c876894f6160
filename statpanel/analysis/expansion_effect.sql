WITH moments AS (
    SELECT source, data_year, expanded_medicaid, count(*) AS n, avg(change) AS mean,
           var_samp(change) AS variance
    FROM cohort_changes GROUP BY ALL
)
SELECT source, data_year, y.n AS n_yes, o.n AS n_no, round(y.mean, 12) AS mean_yes,
       round(o.mean, 12) AS mean_no, round(y.mean - o.mean, 12) AS effect,
       round(sqrt(y.variance / y.n + o.variance / o.n), 12) AS std_error
FROM moments y
JOIN moments o USING (source, data_year)
WHERE y.expanded_medicaid = 'Yes' AND o.expanded_medicaid = 'No'
