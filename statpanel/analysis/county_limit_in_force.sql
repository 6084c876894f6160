SELECT geoid, data_year, state, rate, year AS limit_year, elig_limit
FROM current_counties
LEFT JOIN first_state_names names USING (state)
LEFT JOIN current_limits limits ON limits.location = names.location AND year <= data_year
QUALIFY row_number() OVER (PARTITION BY geoid, data_year ORDER BY year DESC) = 1
