SELECT row_id, 'geoid' AS reason, geoid, data_year FROM county_rows WHERE geoid != state || county
UNION SELECT row_id, 'name', geoid, data_year FROM county_rows
WHERE name IS NULL OR trim(name, ' ') = ''
UNION SELECT row_id, 'count', geoid, data_year FROM county_rows
WHERE trim(nui_pt, ' ') NOT IN ('', 'N/A', 'NaN') AND (whole_bigint(nui_pt) >= 0) IS NOT TRUE
UNION SELECT row_id, 'rate', geoid, data_year FROM county_rows
WHERE trim(pctui_pt, ' ') NOT IN ('', 'N/A', 'NaN')
  AND (plain_decimal(pctui_pt) BETWEEN 0 AND 100) IS NOT TRUE
