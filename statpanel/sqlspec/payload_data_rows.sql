-- The data rows of usable responses, with cells bound by header name.
SELECT payload_id, batch_id, dataset, request_year, fetched_at, row_no::INTEGER AS row_no,
       cell_headed('NAME') AS name, cell_headed('STABREV') AS stabrev,
       cell_headed('GEOID') AS geoid, cell_headed('NUI_PT') AS nui_pt,
       cell_headed('PCTUI_PT') AS pctui_pt, cell_headed('RACECAT') AS racecat,
       cell_headed('RACE_DESC') AS race_desc, cell_headed('AGECAT') AS agecat,
       cell_headed('AGE_DESC') AS age_desc, cell_headed('time') AS time,
       cell_headed('state') AS state, cell_headed('county') AS county
FROM (
    SELECT * EXCLUDE (body, records), records[1] AS header, unnest(records) AS cells,
           generate_subscripts(records, 1) - 1 AS row_no
    FROM parsed_payloads
)
WHERE row_no > 0
