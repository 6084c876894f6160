-- The states whose current flag is a clear yes or no.
SELECT location, expanded_medicaid FROM current_policy
WHERE location != 'United States' AND expanded_medicaid IN ('Yes', 'No')
