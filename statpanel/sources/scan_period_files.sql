SELECT * EXCLUDE (batch_id, fetched_at) FROM coverage_report_rows WHERE year BETWEEN 2008 AND 2019
