SELECT batch_id, location, income_level, plain_decimal(cell) AS percent, expanded_medicaid, state
FROM (
    SELECT batch_id, cell_headed('Location') AS location, income_level,
           cell_headed(income_level) AS cell
    FROM (
        SELECT *, unnest(['Under 100%', '100-199%', '200-399%', '400%+']) AS income_level
        FROM report_data_rows
        WHERE file_name = 'uninsured_by_fpl_2018.csv'
    )
)
JOIN flagged_state_codes USING (batch_id, location)
