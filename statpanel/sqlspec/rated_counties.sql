-- The current county rows that have a rate.
SELECT * FROM current_counties WHERE rate IS NOT NULL
