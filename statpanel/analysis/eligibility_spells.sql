SELECT *, round(elig_limit - lag(elig_limit) OVER (PARTITION BY location ORDER BY first_year), 9)
              AS change
FROM (
    SELECT location, min(year) AS first_year, max(year) AS last_year, count(*)::INTEGER AS n_years,
           elig_limit
    FROM (
        SELECT *, row_number() OVER (PARTITION BY location ORDER BY year)
                  - row_number() OVER (PARTITION BY location, elig_limit ORDER BY year) AS run
        FROM current_limits
        WHERE location != 'United States' AND year >= 2008
    )
    GROUP BY location, elig_limit, run
)
