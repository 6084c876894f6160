SELECT geoid, data_year::INTEGER AS data_year,
       coalesce(c.rate, round(fill(c.rate) OVER (PARTITION BY geoid ORDER BY data_year), 9))
           AS rate,
       c.rate IS NULL AS filled
FROM (
    SELECT geoid, unnest(generate_series(min(data_year), max(data_year))) AS data_year
    FROM rated_counties GROUP BY geoid
)
LEFT JOIN rated_counties c USING (geoid, data_year)
