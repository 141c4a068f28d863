WITH lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY list, request_id ORDER BY round(score, 6) DESC, mdr_text_key
    ) AS place
    FROM search_scores
    QUALIFY place <= 100
),
fused AS (SELECT request_id, mdr_text_key, sum(1 / (60 + place)) AS score FROM lists GROUP BY ALL)
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY round(score, 9) DESC, mdr_text_key
    )::INT AS hit_rank,
    mdr_text_key, score, mdr_report_key, report_number, event_type, citation_title, source_url,
    redaction_flag
FROM fused
JOIN search_documents USING (mdr_text_key)
QUALIFY hit_rank <= 10
