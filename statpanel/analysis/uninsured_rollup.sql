SELECT data_year,
       CASE WHEN grouping(c.cohort) = 1 THEN 'all' WHEN grouping(c.state) = 1 THEN 'cohort'
            ELSE 'state' END AS level,
       coalesce(c.cohort, 'ALL') AS cohort, coalesce(c.state, 'ALL') AS state,
       count(*) AS n_counties, try_cast(sum(uninsured) AS BIGINT) AS number_uninsured,
       sum(100 * uninsured::DOUBLE / rate) AS population,
       sum(uninsured) / population AS percent_uninsured
FROM (
    SELECT data_year, state, uninsured, rate,
           if(expanded_medicaid IN ('Yes', 'No'), expanded_medicaid, 'Unknown') AS cohort
    FROM current_counties
    LEFT JOIN first_state_names USING (state)
    LEFT JOIN current_policy USING (location)
    WHERE uninsured > 0 AND rate > 0
) c
GROUP BY data_year, ROLLUP (c.cohort, c.state)
