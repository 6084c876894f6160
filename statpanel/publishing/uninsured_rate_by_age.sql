SELECT batch_id, year, age_group, figure AS perc_uninsured
FROM national_age_figures
WHERE file_name = 'uninsured_by_age_2008_2019.csv'
