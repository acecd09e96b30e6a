WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
scored AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS agrees, list_dot_product(a.v, c.v)::BIGINT AS score
    FROM usable AS a JOIN usable AS c ON a.vec_id % 100 = 0 AND a.vec_id != c.vec_id
),
positives AS (
    FROM scored WHERE agrees QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT p.anchor_id, p.vec_id AS positive_id,
       row_number() OVER (PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INTEGER AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives AS p JOIN scored AS n
ON p.anchor_id = n.anchor_id AND NOT n.agrees AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
