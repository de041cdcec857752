WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id AS a, b.vec_id AS b
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.93
), degrees AS (
    SELECT vec_id, count(b) AS n_links FROM embeddings LEFT JOIN links ON a = vec_id GROUP BY vec_id
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, b FROM reached JOIN links ON a = other
)
SELECT vec_id, n_links, min(other) AS component_id, min(other) = vec_id AS kept
FROM reached JOIN degrees USING (vec_id)
GROUP BY vec_id, n_links
