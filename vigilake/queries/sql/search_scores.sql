SELECT 'keyword' AS list, * FROM keyword_scores
UNION ALL
SELECT 'vector', * FROM cosine_scores
