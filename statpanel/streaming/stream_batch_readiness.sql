WITH needs AS (
    SELECT batch_id, 'file' AS kind, min(fetched_at) AS met_at
    FROM report_data_rows
    WHERE regexp_full_match(file_name, 'coverage_by_state_20(0[89]|1\d)\.csv') OR file_name IN (
        'medicaid_expansion_enrollment.csv', 'uninsured_by_fpl_2018.csv',
        'medicaid_age_percent.csv', 'medicaid_age_number.csv', 'uninsured_by_age_2008_2019.csv',
        'medicaid_parents_income_eligibility.csv'
    )
    GROUP BY batch_id, file_name
    UNION ALL
    SELECT batch_id, 'dataset', min(fetched_at)
    FROM payload_data_rows
    WHERE dataset IN ('race', 'county') AND (request_year = 2018 OR request_year IS NULL)
    GROUP BY batch_id, dataset
)
SELECT batch_id, (count(*) FILTER (kind = 'file'))::INTEGER AS n_files,
       (count(*) FILTER (kind = 'dataset'))::INTEGER AS n_datasets,
       CASE WHEN count(kind) = 20 THEN max(met_at) END AS ready_at
FROM (SELECT batch_id FROM report_files UNION SELECT batch_id FROM api_payloads)
LEFT JOIN needs USING (batch_id)
GROUP BY batch_id
