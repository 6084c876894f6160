SELECT * REPLACE (
    coalesce(location, '0') AS location,
    coalesce(expanded_medicaid, '0') AS expanded_medicaid,
    coalesce(whole_bigint(total_medicaid_enrollment), 0) AS total_medicaid_enrollment,
    coalesce(whole_bigint(expansion_enrollment), 0) AS expansion_enrollment,
    coalesce(whole_bigint(enrollment_newly_eligible), 0) AS enrollment_newly_eligible,
    coalesce(whole_bigint(enrollment_not_newly_eligible), 0) AS enrollment_not_newly_eligible
)
FROM policy_rows
