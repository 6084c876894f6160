SELECT expanded_medicaid, income_level, count(*) AS n_states, min(rate) AS low,
       quantile_cont(rate, 0.25) AS q1, median(rate) AS median, quantile_cont(rate, 0.75) AS q3,
       max(rate) AS high
FROM (
    SELECT location, income_level, plain_decimal(cell) AS rate
    FROM (
        SELECT * FROM income_rows
        QUALIFY row_number() OVER (PARTITION BY location ORDER BY fetched_at DESC, row_id DESC) = 1
    ) UNPIVOT (cell FOR income_level IN (under_100, from_100_to_199, from_200_to_399, from_400))
)
JOIN cohort_states USING (location)
WHERE rate IS NOT NULL
GROUP BY ALL
