SELECT * RENAME (nui_pt AS number_uninsured, pctui_pt AS rate, race_desc AS race_category)
FROM race_rows
