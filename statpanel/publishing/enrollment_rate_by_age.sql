SELECT batch_id, year, age_group, figure AS perc_medicaid
FROM national_age_figures
WHERE file_name = 'medicaid_age_percent.csv'
