WITH shares AS (
    SELECT side, location, data_year,
           [plain_decimal(cell)
            FOR cell IN [employer, non_group, medicaid, medicare, military, uninsured]] AS figures
    FROM (
        SELECT *, 'old' AS side FROM current_coverage WHERE location != 'United States'
        UNION ALL BY NAME SELECT *, 'new' AS side FROM released_coverage
    )
)
SELECT location, data_year,
       CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN o.side IS NOT NULL AND n.side IS NOT NULL THEN array_to_string(list_filter(
           ['employer', 'non_group', 'medicaid', 'medicare', 'military', 'uninsured'],
           lambda share, i: o.figures[i] IS DISTINCT FROM n.figures[i]
       ), ',') END AS changed_columns
FROM (SELECT * FROM shares WHERE side = 'old') o
FULL JOIN (SELECT * FROM shares WHERE side = 'new') n USING (location, data_year)
WHERE o.figures IS DISTINCT FROM n.figures
