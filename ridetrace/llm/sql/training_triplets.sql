WITH usable AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::double)) AS vector
    FROM labelled_vectors
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), pairs AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_alike,
           coalesce(list_sum(list_transform(
               list_zip(a.vector, b.vector), lambda pair: pair[1] * pair[2])), 0)::bigint AS score
    FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE a.vec_id % 100 = 0
), positives AS (
    SELECT * FROM pairs WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT p.anchor_id, p.vec_id AS positive_id,
       (row_number() OVER (
           PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::int AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN pairs n ON n.anchor_id = p.anchor_id AND NOT n.is_alike
WHERE 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5
