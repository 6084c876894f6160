WITH counts AS (
    SELECT state, data_year, race_desc = 'All Races' AS is_total, whole_bigint(nui_pt) AS persons
    FROM race_count_rows
    WHERE race_desc IN (
        'All Races', 'White alone, not Hispanic', 'Black alone, not Hispanic',
        'Other groups combined'
    )
    QUALIFY row_number() OVER (
        PARTITION BY state, data_year, race_desc ORDER BY fetched_at DESC, row_id DESC
    ) = 1
), sums AS (
    SELECT state, data_year, max(persons) FILTER (is_total) AS total,
           CASE WHEN count(persons) FILTER (NOT is_total) = 3
                THEN try_cast(sum(persons) FILTER (NOT is_total) AS BIGINT) END AS group_sum,
           try_cast(group_sum::HUGEINT - total AS BIGINT) AS difference
    FROM counts
    GROUP BY state, data_year
)
SELECT *,
       CASE WHEN difference > 2 THEN 'over' WHEN difference < -2 THEN 'under' ELSE 'incomplete' END
           AS problem
FROM sums
WHERE difference IS NULL OR difference NOT BETWEEN -2 AND 2
