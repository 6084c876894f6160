SELECT geoid, min(data_year)::INTEGER AS first_year, max(data_year)::INTEGER AS last_year,
       (count(*) - count(row_id))::INTEGER AS n_absent
FROM (
    SELECT geoid, data_year, row_id,
           data_year - row_number() OVER (PARTITION BY geoid ORDER BY data_year) AS run
    FROM (
        SELECT geoid, unnest(range(2008, 2019)) AS data_year
        FROM (SELECT DISTINCT geoid FROM county_rows)
    )
    LEFT JOIN current_counties USING (geoid, data_year)
    WHERE rate IS NULL
)
GROUP BY geoid, run
