SELECT file_id, row_no, col_no::INTEGER AS col_no, nullif(header[col_no], '') AS header,
       cells[col_no] AS cell
FROM (SELECT *, generate_subscripts(header, 1) AS col_no FROM report_data_rows)
