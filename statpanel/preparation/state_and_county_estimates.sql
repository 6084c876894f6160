SELECT geo_level, row_id, name, stabrev, nui_pt, pctui_pt, racecat, race_desc, data_year, state,
       geoid, county, fetched_at, loaded_at
FROM (
    SELECT 'state' AS geo_level, * FROM race_rows
    UNION ALL BY NAME SELECT 'county' AS geo_level, * FROM county_rows
)
