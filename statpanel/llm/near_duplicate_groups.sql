-- The components of all pairs of texts whose 5-word shingles have a Jaccard similarity of 0.75.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ')
         FOR i IN generate_series(1, greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM split
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON reachable.other = links.doc_id
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
       min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reachable
GROUP BY doc_id
