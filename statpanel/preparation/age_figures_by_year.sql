SELECT * FROM (
    SELECT row_id, report, location, unnest(range(2008, 2020))::INTEGER AS year,
           unnest([plain_decimal(cell) FOR cell IN adult_cells]) AS adults,
           unnest([plain_decimal(cell) FOR cell IN child_cells]) AS children,
           unnest([plain_decimal(cell) FOR cell IN total_cells]) AS total
    FROM (
        SELECT row_id, report, location, list_value(*COLUMNS('__adults$')) AS adult_cells,
               list_value(*COLUMNS('__children$')) AS child_cells,
               list_value(*COLUMNS('__total$')) AS total_cells
        FROM age_rows
    )
)
WHERE coalesce(adults, children, total) IS NOT NULL
