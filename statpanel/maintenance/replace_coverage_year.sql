SELECT location, data_year, plain_decimal(c.employer) AS employer,
       plain_decimal(c.medicaid) AS medicaid, plain_decimal(c.uninsured) AS uninsured, origin
FROM (
    SELECT *, 'stored' AS origin FROM current_coverage
    WHERE data_year != 2019 AND location != 'United States'
    UNION ALL BY NAME
    SELECT *, 'reloaded' AS origin FROM released_coverage WHERE data_year = 2019
) c
