-- The three main shares of the current coverage rows, a row each.
SELECT location, data_year, source, plain_decimal(cell) AS share
FROM current_coverage UNPIVOT INCLUDE NULLS (cell FOR source IN (employer, medicaid, uninsured))
