-- The labels of all descriptions that the enrichment table lacks.
SELECT DISTINCT ON (mdr_text_key) mdr_text_key, mdr_report_key, failure_mode, severity_bucket
FROM classified_descriptions
ANTI JOIN event_enrichment USING (mdr_text_key)
ORDER BY narrative_text, mdr_report_key
