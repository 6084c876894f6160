SELECT * FROM limits_by_period WHERE year >= 2008 AND location IS DISTINCT FROM 'United States'
