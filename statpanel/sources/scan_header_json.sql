SELECT * EXCLUDE (batch_id, dataset, request_year, fetched_at) FROM payload_data_rows
