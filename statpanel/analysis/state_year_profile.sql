SELECT c.location, c.data_year, plain_decimal(c.medicaid) AS medicaid,
       plain_decimal(c.uninsured) AS uninsured, expanded_medicaid, children AS child_uninsured,
       elig_limit, state, rate / 100 AS percent_uninsured
FROM current_coverage c
LEFT JOIN current_policy p ON p.location = c.location
LEFT JOIN current_ages a
    ON a.location = c.location AND a.year = c.data_year AND report = 'uninsured_by_age_2008_2019'
LEFT JOIN current_limits l ON l.location = c.location AND l.year = c.data_year
LEFT JOIN (
    SELECT * FROM current_races WHERE race_desc = 'All Races'
    QUALIFY row_number() OVER (PARTITION BY name, data_year ORDER BY state) = 1
) r ON r.name = c.location AND r.data_year = c.data_year
WHERE c.location != 'United States'
