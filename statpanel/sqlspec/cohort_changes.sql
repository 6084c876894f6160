-- How each main share of a cohort's states changed from 2008 to every later year.
SELECT location, expanded_medicaid, source, later.data_year, later.share - base.share AS change
FROM current_main_shares later
JOIN current_main_shares base USING (location, source)
JOIN cohort_states USING (location)
WHERE base.data_year = 2008 AND later.data_year > 2008 AND later.share - base.share IS NOT NULL
