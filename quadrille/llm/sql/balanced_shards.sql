WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents
), cut AS (
    SELECT *, (2 * sum(size) OVER (ORDER BY doc_id NULLS FIRST ROWS UNBOUNDED PRECEDING) - size) * 24
        // (2 * sum(size) OVER ()) AS shard
    FROM sized
)
SELECT doc_id, size, shard::INTEGER AS shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id NULLS FIRST) - 1 AS slot
FROM cut
