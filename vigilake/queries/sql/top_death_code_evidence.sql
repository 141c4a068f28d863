WITH leader AS (
    SELECT product_code, count(*) AS death_count
    FROM event_star
    WHERE event_type = 'Death' AND product_code <> ''
    GROUP BY ALL
    ORDER BY death_count DESC, product_code
    LIMIT 1
)
SELECT
    row_number() OVER (ORDER BY report_year DESC NULLS LAST, mdr_text_key)::INT AS place,
    product_code, death_count, mdr_text_key, mdr_report_key, report_number, citation_title,
    source_url, redaction_flag, narrative_text
FROM description_documents
JOIN leader USING (product_code)
WHERE event_type = 'Death'
QUALIFY place <= 10
