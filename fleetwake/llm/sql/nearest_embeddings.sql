WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS term, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.weight * c.weight)::BIGINT AS score
    FROM components q JOIN components c ON q.term = c.term AND q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
