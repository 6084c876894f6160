SELECT 'cell' AS scope, row_id, name, geoid, nui_pt, nullif(pctui_pt, 'N/A') AS pctui_pt,
       data_year, state
FROM county_rows
UNION ALL
SELECT 'row', row_id, name, geoid, nui_pt, pctui_pt, data_year, state
FROM county_rows WHERE pctui_pt IS DISTINCT FROM 'N/A'
UNION ALL
SELECT 'row', row_id, NULL, NULL, NULL, NULL, NULL, NULL FROM county_rows WHERE pctui_pt = 'N/A'
