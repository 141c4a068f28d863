SELECT
    term, count(*) AS document_count, sum(occurrences)::BIGINT AS occurrence_count,
    max(occurrences) AS max_count
FROM term_postings
GROUP BY ALL
