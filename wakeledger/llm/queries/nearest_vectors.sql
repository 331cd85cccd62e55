-- Every fiftieth vector against all others, by the inner product of their components in 256ths.
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))
), scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id,
           list_inner_product(asked.vector, offered.vector)::BIGINT AS score
    FROM vectors AS asked
    JOIN vectors AS offered ON asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
