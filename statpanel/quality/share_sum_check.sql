WITH sums AS (
    SELECT location, data_year,
           CASE WHEN count(share) = 6 THEN round(sum(share), 9) END AS share_sum,
           (count(*) FILTER (cell = '<.01'))::INTEGER AS n_censored
    FROM (
        SELECT *, if(cell = '<.01', 0, plain_decimal(cell)) AS share
        FROM current_coverage UNPIVOT INCLUDE NULLS (
            cell FOR source IN (employer, non_group, medicaid, medicare, military, uninsured)
        )
    )
    GROUP BY location, data_year
)
SELECT *, CASE WHEN share_sum IS NULL THEN 'incomplete' WHEN share_sum > 1.002 THEN 'over'
               WHEN share_sum < 0.998 - 0.01 * n_censored THEN 'under' END AS problem
FROM sums
WHERE problem IS NOT NULL
