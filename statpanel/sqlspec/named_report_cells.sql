-- A row per data row and distinct header name.
SELECT file_id, batch_id, file_name, row_no, heading,
       cell_headed('Location') AS location, cell_headed(heading) AS cell
FROM (SELECT *, unnest(list_distinct(header)) AS heading FROM report_data_rows)
