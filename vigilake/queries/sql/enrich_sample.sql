SELECT DISTINCT ON (mdr_text_key) mdr_text_key, mdr_report_key, failure_mode, severity_bucket
FROM classified_descriptions
WHERE narrative_length BETWEEN 40 AND 4000
ORDER BY mdr_text_key, narrative_text, mdr_report_key
LIMIT 200
