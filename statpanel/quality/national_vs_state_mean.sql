SELECT *, round(published - state_mean, 9) AS gap
FROM (
    SELECT data_year, source, max(share) FILTER (location = 'United States') AS published,
           count(share) FILTER (location != 'United States') AS n_states,
           avg(share) FILTER (location != 'United States') AS state_mean,
           min(share) FILTER (location != 'United States') AS state_min,
           max(share) FILTER (location != 'United States') AS state_max
    FROM current_main_shares
    GROUP BY ALL
)
