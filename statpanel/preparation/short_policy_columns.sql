SELECT row_id, location, expanded_medicaid AS expanded, total_medicaid_enrollment AS enrolled,
       expansion_enrollment AS by_expansion, enrollment_newly_eligible AS newly_eligible,
       enrollment_not_newly_eligible AS eligible_before
FROM policy_rows
