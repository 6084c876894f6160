SELECT batch_id, year, age_group, figure AS num_medicaid, figure / 1000000 AS num_medicaid_mil
FROM national_age_figures
WHERE file_name = 'medicaid_age_number.csv' AND age_group != 'Total'
