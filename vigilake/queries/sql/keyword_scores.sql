-- The BM25 score of every document that holds a word of a request.
WITH asked AS (
    SELECT DISTINCT request_id,
        lower(unnest(regexp_extract_all(query_text, '[\p{L}\p{Nd}]+'))) AS term
    FROM search_requests
),
matches AS (
    SELECT
        request_id, mdr_text_key,
        occurrences::DOUBLE AS f,
        document_count::DOUBLE AS holders,
        (SELECT count(*) FROM search_documents) AS documents,
        token_count / (SELECT avg(token_count) FROM search_documents) AS relative_length
    FROM asked
    JOIN term_postings USING (term)
    JOIN search_index_build USING (term)
)
SELECT request_id, mdr_text_key, sum(
    ln(1 + (documents - holders + 0.5) / (holders + 0.5))
    * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * relative_length))
) AS score
FROM matches
GROUP BY ALL
