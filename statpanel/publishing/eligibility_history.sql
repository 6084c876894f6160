SELECT batch_id, location, plain_decimal(cell) AS elig_limit,
       CASE heading WHEN 'December 2009' THEN 2010 ELSE try_cast(heading[-4:] AS INTEGER) END
           AS year
FROM named_report_cells
WHERE file_name = 'medicaid_parents_income_eligibility.csv'
  AND location IS DISTINCT FROM 'United States'
  AND regexp_full_match(heading, '\pL+ \d{4}') AND year >= 2008 AND elig_limit IS NOT NULL
