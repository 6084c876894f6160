WITH editions AS (SELECT unnest([2017, 2019]) AS edition)
SELECT edition, table_name, batch_id, count(*) AS n_rows, count(value) AS n_values,
       sum(value) AS value_sum, sum(highlight)::BIGINT AS highlight_sum
FROM (
    SELECT edition, 'overall_trend' AS table_name, batch_id, percent_uninsured AS value,
           (name IS NOT DISTINCT FROM 'Massachusetts')::INTEGER AS highlight
    FROM overall_trend, editions
    UNION ALL
    SELECT edition, 'group_snapshot', batch_id, percent_uninsured, NULL
    FROM typed_race_estimates JOIN editions ON time = edition
    WHERE race_category IN ('Black alone, not Hispanic', 'Other groups combined')
    UNION ALL
    SELECT edition, 'county_snapshot', batch_id, plain_decimal(pctui_pt) / 100, NULL
    FROM payload_data_rows JOIN editions ON request_year = edition
    WHERE dataset = 'county'
    UNION ALL
    SELECT edition, 'coverage_by_state', batch_id, plain_decimal(uninsured), NULL
    FROM coverage_report_rows
    JOIN flagged_state_codes USING (batch_id, location)
    JOIN editions ON year IN (2008, edition)
    WHERE military IS DISTINCT FROM '<.01'
    UNION ALL
    SELECT edition, 'coverage_national', batch_id, unnest([
               plain_decimal(medicaid), plain_decimal(employer), plain_decimal(uninsured),
               plain_decimal(non_group) + plain_decimal(medicare) + plain_decimal(military)
           ]), NULL
    FROM coverage_report_rows JOIN editions ON year BETWEEN 2008 AND edition + 1
    WHERE location = 'United States' AND military IS DISTINCT FROM '<.01'
)
GROUP BY ALL
UNION ALL
SELECT edition, table_name, batch_id, n_rows, n_values, value_sum, NULL
FROM publish_chart_tables, editions
WHERE table_name LIKE '%_by_age' OR table_name IN ('rate_by_income_band', 'eligibility_history')
