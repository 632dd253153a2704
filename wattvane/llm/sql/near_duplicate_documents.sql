-- Every two documents that share a word pair are compared.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, if(len(words) < 2, words, list_distinct(
        list_transform(list_zip(words, words[2:], true), lambda pair: pair[1] || ' ' || pair[2])
    )) AS shingles
    FROM worded
),
held AS (SELECT DISTINCT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM held AS one JOIN held AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
)
SELECT doc_id, len(shingles) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
    component_id IS NOT DISTINCT FROM doc_id AS kept
FROM sets LEFT JOIN {{ smallest_reachable(links) }} ON id = doc_id
