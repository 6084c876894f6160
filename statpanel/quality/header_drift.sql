WITH headers AS (
    SELECT file_id, regexp_replace(file_name, '[0-9]', '', 'g') AS family, texts AS header
    FROM counted_report_lines WHERE row_no = 0
), commonest AS (
    SELECT family, header AS usual FROM headers GROUP BY family, header
    QUALIFY row_number() OVER (PARTITION BY family ORDER BY count(*) DESC, min(file_id)) = 1
)
SELECT file_id, family,
       len([n FOR n IN list_distinct(header) IF NOT list_contains(usual, n)])::INTEGER AS n_added,
       len([n FOR n IN list_distinct(usual) IF NOT list_contains(header, n)])::INTEGER AS n_lost,
       list_filter(header, lambda n, i: list_contains(usual, n) AND list_position(header, n) = i)
       != list_filter(usual, lambda n, i: list_contains(header, n) AND list_position(usual, n) = i)
           AS reordered
FROM headers
JOIN commonest USING (family)
WHERE header != usual
