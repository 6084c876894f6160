-- Each text without the lines that five or more sources share.
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM numbered
), marked AS (
    SELECT *, content != '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS removed
    FROM trimmed
)
SELECT doc_id,
       count(*) FILTER (removed) AS n_removed_lines,
       CASE WHEN count(line) > 0 THEN
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '')
       END AS text
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
