SELECT file_id, row_no, line FROM counted_report_lines WHERE row_no > 52
