WITH counts AS (
    SELECT file_id, coalesce(max(width), 0)::INTEGER AS n_columns,
           (count(*) FILTER (kept))::INTEGER AS n_rows,
           (count(*) FILTER (kept AND place = 'United States'))::INTEGER AS n_national,
           (count(place) FILTER (kept) - count(DISTINCT place) FILTER (kept))::INTEGER
               AS n_repeated,
           (count(*) FILTER (kept AND n_cells = 1))::INTEGER AS n_notes,
           (count(*) FILTER (kept AND n_cells > width))::INTEGER AS n_wide,
           (count(*) FILTER (row_no > 52 AND n_cells > 1))::INTEGER AS n_cut_rows
    FROM report_files
    LEFT JOIN (
        SELECT file_id, row_no, row_no BETWEEN 1 AND 52 AS kept, len(texts) AS n_cells,
               nullif(nullif(texts[1], ''), 'N/A') AS place,
               first_value(len(texts)) OVER (PARTITION BY file_id ORDER BY row_no) AS width
        FROM counted_report_lines
    ) USING (file_id)
    GROUP BY file_id
)
SELECT *, n_rows = 52 AND n_national = 1 AND n_repeated + n_notes + n_wide + n_cut_rows = 0 AS ok
FROM counts
