SELECT * RENAME (december_2009 AS january_2010) FROM limit_rows
