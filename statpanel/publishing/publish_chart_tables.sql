SELECT table_name, batch_id, count(*) AS n_rows, count(value) AS n_values, sum(value) AS value_sum
FROM (
    SELECT 'group_snapshot' AS table_name, batch_id, percent_uninsured AS value FROM group_snapshot
    UNION ALL SELECT 'overall_trend', batch_id, percent_uninsured FROM overall_trend
    UNION ALL SELECT 'county_snapshot', batch_id, percent_uninsured FROM county_snapshot
    UNION ALL SELECT 'coverage_by_state', batch_id, uninsured FROM coverage_by_state
    UNION ALL SELECT 'coverage_national', batch_id, percent FROM coverage_national
    UNION ALL SELECT 'rate_by_income_band', batch_id, percent FROM rate_by_income_band
    UNION ALL SELECT 'enrollment_rate_by_age', batch_id, perc_medicaid FROM enrollment_rate_by_age
    UNION ALL SELECT 'enrollment_count_by_age', batch_id, num_medicaid FROM enrollment_count_by_age
    UNION ALL SELECT 'uninsured_rate_by_age', batch_id, perc_uninsured FROM uninsured_rate_by_age
    UNION ALL SELECT 'eligibility_history', batch_id, elig_limit FROM eligibility_history
)
GROUP BY ALL
