SELECT row_id, name, split_part(name, ', ', 1) AS county_name,
       CASE WHEN contains(name, ', ') THEN substr(name, strpos(name, ', ') + 2) END AS qualifier
FROM county_rows
