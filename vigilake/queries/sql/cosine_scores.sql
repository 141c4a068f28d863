-- The cosine of every usable request vector with every usable document vector.
WITH vectors AS MATERIALIZED (
    SELECT request_id, mdr_text_key, embedding::DOUBLE[] AS embedding
    FROM (
        SELECT * FROM search_requests
        UNION ALL BY NAME
        SELECT * FROM narrative_embeddings SEMI JOIN search_documents USING (mdr_text_key)
    )
    WHERE len(embedding) = 64
        AND len([x FOR x IN embedding IF isfinite(x)]) = 64
        AND len([x FOR x IN embedding IF x <> 0]) > 0
)
SELECT
    request.request_id,
    segment.mdr_text_key,
    list_cosine_similarity(request.embedding, segment.embedding) AS score
FROM vectors AS request
JOIN vectors AS segment ON request.request_id IS NOT NULL AND segment.mdr_text_key IS NOT NULL
