SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY round(score, 6) DESC, mdr_text_key
    )::INT AS hit_rank,
    mdr_text_key,
    score
FROM keyword_scores
QUALIFY hit_rank <= 10
