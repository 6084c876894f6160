-- The measures of each text, and the verdict of all rules.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [x FOR x IN string_split(body, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM split
), phrases AS (
    SELECT doc_id, first, string_agg(word, ' ') OVER eight AS phrase
    FROM numbered
    WINDOW eight AS (PARTITION BY doc_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeats AS (
    SELECT doc_id, first FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(first, first + 8)) AS place FROM repeats)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 5 * n_symbols <= n_words
           AND 10 * len([x FOR x IN words IF regexp_matches(x, '\p{L}')]) >= 7 * n_words
           AND 2 * len([x FOR x IN words IF regexp_full_match(x, '\p{Lu}{2}\P{Ll}*')]) <= n_words
           AND 2 * n_dup_lines <= len(lines)
           AND 10 * len([x FOR x IN lines IF regexp_matches(x, '^\s*[-*•‣◦]\s')]) <= 9 * len(lines)
           AS kept
FROM split LEFT JOIN covered USING (doc_id)
