-- Every two usable vectors of a label are compared.
WITH usable AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS vector
    FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
        AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
),
links AS MATERIALIZED (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM usable AS one JOIN usable AS other USING (label)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.98
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    coalesce(smallest, vec_id) AS component_id, component_id IS NOT DISTINCT FROM vec_id AS kept
FROM embeddings LEFT JOIN {{ smallest_reachable(links) }} ON id = vec_id
