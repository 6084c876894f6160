SELECT location, report, year, adults, children, total
FROM current_ages
WHERE CASE report WHEN 'medicaid_age_number' THEN round(abs(adults + children - total), 9) > 100
           ELSE (total < adults AND total < children) OR (total > adults AND total > children) END
