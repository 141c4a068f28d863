-- How often each term occurs in each document.
SELECT lower(token) AS term, mdr_text_key, token_count, count(*) AS occurrences
FROM (
    SELECT *, unnest(regexp_extract_all(narrative_text, '[\p{L}\p{Nd}]+')) AS token
    FROM search_documents
)
GROUP BY ALL
