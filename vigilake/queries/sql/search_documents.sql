SELECT DISTINCT ON (mdr_text_key)
    *, len(regexp_extract_all(narrative_text, '[\p{L}\p{Nd}]+'))::INT AS token_count
FROM search_corpus
WHERE mdr_text_key IS NOT NULL
ORDER BY narrative_text, mdr_report_key, text_type_code, event_type, report_year, report_number
