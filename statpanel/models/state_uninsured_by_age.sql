-- The figures that children's rates are learned from.
SELECT location, year, adults, children, total
FROM current_ages
WHERE report = 'uninsured_by_age_2008_2019' AND location != 'United States'
