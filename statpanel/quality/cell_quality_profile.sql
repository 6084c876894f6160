WITH cells AS (
    SELECT 'county_rows' AS table_name, column_name, cell
    FROM county_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (nui_pt, pctui_pt))
    UNION ALL SELECT 'race_rows', column_name, cell
    FROM race_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (nui_pt, pctui_pt))
    UNION ALL SELECT 'policy_rows', column_name, cell
    FROM policy_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('enrollment')))
    UNION ALL SELECT 'coverage_rows', column_name, cell
    FROM coverage_rows UNPIVOT INCLUDE NULLS (
        cell FOR column_name
        IN (employer, non_group, medicaid, medicare, military, uninsured, total)
    )
    UNION ALL SELECT 'income_rows', column_name, cell
    FROM income_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('\d|total')))
    UNION ALL SELECT 'age_rows', column_name, cell
    FROM age_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('\d')))
    UNION ALL SELECT 'limit_rows', column_name, cell
    FROM limit_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('\d')))
), classed AS (
    SELECT *, plain_decimal(cell) AS value,
           CASE WHEN value IS NOT NULL THEN 'number'
                WHEN cell IS NULL OR trim(cell, ' ') IN ('', 'N/A', 'NaN') THEN 'missing'
                WHEN cell = '<.01' THEN 'censored' ELSE 'junk' END AS kind
    FROM cells
)
SELECT table_name, column_name, count(*) FILTER (kind = 'number') AS n_number,
       count(*) FILTER (kind = 'missing') AS n_missing,
       count(*) FILTER (kind = 'censored') AS n_censored, count(*) FILTER (kind = 'junk') AS n_junk,
       min(value) AS min_value, max(value) AS max_value
FROM classed
GROUP BY ALL
