SELECT *,
       round(gap - first_value(gap) OVER (PARTITION BY state ORDER BY data_year), 9) AS gap_change
FROM (
    SELECT state, data_year, white.rate AS white_rate, black.rate AS black_rate,
           round(black.rate - white.rate, 9) AS gap, black.rate / nullif(white.rate, 0) AS ratio
    FROM current_races white
    JOIN current_races black USING (state, data_year)
    WHERE white.race_desc = 'White alone, not Hispanic'
      AND black.race_desc = 'Black alone, not Hispanic' AND gap IS NOT NULL
)
