SELECT expanded_medicaid, data_year, source, count(*) AS n_states, avg(share) AS mean_share,
       median(share) AS median_share
FROM (
    SELECT location, data_year, unnest(['Employer', 'Medicaid', 'Uninsured', 'Other']) AS source,
           unnest([
               plain_decimal(employer), plain_decimal(medicaid), plain_decimal(uninsured),
               plain_decimal(non_group) + plain_decimal(medicare)
                   + if(military = '<.01', 0, plain_decimal(military))
           ]) AS share
    FROM current_coverage
)
JOIN cohort_states USING (location)
WHERE share IS NOT NULL
GROUP BY ALL
