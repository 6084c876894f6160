SELECT batch_id, coalesce(cells[1], '0') AS location, coalesce(cells[2], '0') AS expanded_medicaid,
       coalesce(whole_bigint(cells[3]), 0) AS total_medicaid_enrollment,
       coalesce(whole_bigint(cells[4]), 0) AS expansion_enrollment,
       coalesce(whole_bigint(cells[5]), 0) AS enrollment_newly_eligible,
       coalesce(whole_bigint(cells[6]), 0) AS enrollment_not_newly_eligible
FROM report_data_rows
WHERE file_name = 'medicaid_expansion_enrollment.csv' AND cells[1] IS DISTINCT FROM 'United States'
