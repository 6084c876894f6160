-- The non-blank lines after a report's preamble, with their unquoted cells. The header is row 0.
SELECT * EXCLUDE (line_no),
       (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::INTEGER AS row_no,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS texts
FROM (
    SELECT * EXCLUDE (content, lines), unnest(lines) AS line,
           generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM report_files)
)
WHERE line_no > 2 AND trim(line, ' ') != ''
