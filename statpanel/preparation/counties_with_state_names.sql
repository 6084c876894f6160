SELECT row_id, geoid, data_year, state, pairs.name AS state_name
FROM county_rows
JOIN state_code_pairs pairs USING (state)
WHERE pairs.name IS NOT NULL
