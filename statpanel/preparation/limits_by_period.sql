SELECT row_id, location, split_part(period, '_', 1) AS month,
       split_part(period, '_', 2)::INTEGER AS year, plain_decimal(cell) AS elig_limit
FROM limits_with_2010 UNPIVOT (cell FOR period IN (COLUMNS('_\d{4}$')))
WHERE elig_limit IS NOT NULL
