SELECT row_id, race_desc, left(race_desc, 5) AS race_cat_short FROM race_rows
