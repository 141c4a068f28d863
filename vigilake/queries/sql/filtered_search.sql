WITH conditions AS (
    SELECT request_id, entry.attribute_name, list(entry.wanted) AS wanted
    FROM (SELECT request_id, unnest(filters) AS entry FROM search_requests)
    GROUP BY ALL
),
attributes AS (
    SELECT mdr_text_key, to_json(document) AS fields
    FROM (SELECT * EXCLUDE (narrative_text, token_count) FROM search_documents) AS document
),
failing AS (
    SELECT request_id, mdr_text_key
    FROM search_scores
    JOIN conditions USING (request_id)
    JOIN attributes USING (mdr_text_key)
    WHERE list_contains(wanted, fields ->> attribute_name) IS NOT TRUE
),
lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY list, request_id ORDER BY round(score, 6) DESC, mdr_text_key
    ) AS place
    FROM search_scores
    ANTI JOIN failing USING (request_id, mdr_text_key)
    QUALIFY place <= 100
),
fused AS (SELECT request_id, mdr_text_key, sum(1 / (60 + place)) AS score FROM lists GROUP BY ALL)
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY round(score, 9) DESC, mdr_text_key
    )::INT AS hit_rank,
    mdr_text_key, score, mdr_report_key, report_number, event_type, product_code, brand_name,
    citation_title, source_url, redaction_flag
FROM fused
JOIN search_documents USING (mdr_text_key)
QUALIFY hit_rank <= 15
