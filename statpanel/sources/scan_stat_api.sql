SELECT batch_id, request_year, row_no, name, pctui_pt, time, state, county
FROM payload_data_rows
WHERE payload_id IN (
    SELECT arg_min(payload_id, (fetched_at, payload_id)) FROM parsed_payloads
    WHERE records IS NOT NULL AND dataset = 'county' AND request_year IN (2018, 2019)
    GROUP BY batch_id, request_year
)
