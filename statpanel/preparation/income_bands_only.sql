SELECT * EXCLUDE (total, footnotes) FROM income_rows
