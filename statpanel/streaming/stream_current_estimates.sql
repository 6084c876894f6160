SELECT state, data_year, race_desc, row_id, name, uninsured AS number_uninsured,
       rate / 100 AS percent_uninsured, fetched_at
FROM current_races
