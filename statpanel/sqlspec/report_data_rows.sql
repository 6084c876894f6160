-- The 52 data rows of each report, with its header; empty and unavailable cells are null.
SELECT d.file_id, d.batch_id, d.file_name, d.fetched_at, d.row_no, h.texts AS header,
       [CASE WHEN text NOT IN ('', 'N/A') THEN text END FOR text IN d.texts] AS cells
FROM counted_report_lines d
JOIN counted_report_lines h ON h.file_id = d.file_id AND h.row_no = 0
WHERE d.row_no BETWEEN 1 AND 52
