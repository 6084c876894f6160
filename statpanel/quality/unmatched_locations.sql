SELECT * FROM (
    SELECT *, EXISTS (SELECT 1 FROM policy_rows p WHERE p.location = l.location) AS in_policy,
           EXISTS (SELECT 1 FROM state_code_pairs WHERE name = l.location) AS in_crosswalk
    FROM (
        SELECT 'coverage_rows' AS table_name, location, count(*) AS n_rows
        FROM coverage_rows GROUP BY location
        UNION ALL SELECT 'income_rows', location, count(*) FROM income_rows GROUP BY location
    ) l
)
WHERE location IS DISTINCT FROM 'United States' AND NOT (in_policy AND in_crosswalk)
