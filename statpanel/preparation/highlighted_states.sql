SELECT row_id, name,
       CASE name WHEN 'New Mexico' THEN 1 WHEN 'Massachusetts' THEN 2 ELSE 0 END AS highlight
FROM race_rows
