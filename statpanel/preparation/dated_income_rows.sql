SELECT *, 2018 AS data_year FROM income_rows
