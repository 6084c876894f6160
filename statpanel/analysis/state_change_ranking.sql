SELECT *, rank() OVER (ORDER BY change) AS change_rank,
       CASE change WHEN min(change) OVER () THEN 1 WHEN max(change) OVER () THEN 2 ELSE 0 END
           AS highlight
FROM (
    SELECT state, late.name, early.rate AS rate_2008, late.rate AS rate_2018,
           round(late.rate - early.rate, 9) AS change
    FROM current_races early
    JOIN current_races late USING (state, race_desc)
    WHERE race_desc = 'All Races' AND early.data_year = 2008 AND late.data_year = 2018
      AND change IS NOT NULL
)
