SELECT if(geo_level = 'state', 'race', 'county') AS table_name, row_id, nullif(name, '') AS name,
       nullif(stabrev, '') AS stabrev, nullif(state, '') AS state, data_year,
       plain_decimal(pctui_pt) / 100 AS percent_uninsured
FROM state_and_county_estimates
