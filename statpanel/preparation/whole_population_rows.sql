SELECT * FROM race_rows WHERE race_desc = 'All Races'
