-- The states that get a propensity, with their three features.
SELECT location, plain_decimal(uninsured) AS uninsured_share,
       plain_decimal(medicaid) AS medicaid_share, elig_limit
FROM current_coverage
JOIN current_limits USING (location)
WHERE data_year = 2013 AND year = 2013 AND location != 'United States'
  AND uninsured_share + medicaid_share IS NOT NULL
