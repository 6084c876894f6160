SELECT * FROM race_rows
WHERE race_desc IN ('White alone, not Hispanic', 'Black alone, not Hispanic')
