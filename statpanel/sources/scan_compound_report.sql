SELECT file_id, row_no, location, try_cast(heading[1:4] AS INTEGER) AS year,
       max(plain_decimal(cell)) FILTER (heading[7:] = 'Adults 19-64') AS adults,
       max(plain_decimal(cell)) FILTER (heading[7:] = 'Children 0-18') AS children,
       max(plain_decimal(cell)) FILTER (heading[7:] = 'Total') AS total
FROM named_report_cells
WHERE regexp_matches(heading, '^\d{4}__')
GROUP BY ALL
HAVING coalesce(adults, children, total) IS NOT NULL
