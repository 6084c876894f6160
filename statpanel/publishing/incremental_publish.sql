-- The status after a first run over all inputs.
SELECT batch_id, n_inputs, 1 AS last_run, coalesce(n_rows, 0)::BIGINT AS n_rows
FROM (
    SELECT batch_id, count(*) AS n_inputs
    FROM (SELECT batch_id FROM api_payloads UNION ALL SELECT batch_id FROM report_files)
    GROUP BY ALL
)
LEFT JOIN (SELECT batch_id, sum(n_rows) AS n_rows FROM publish_chart_tables GROUP BY ALL)
    USING (batch_id)
