SELECT
    count(*) AS enriched_rows,
    count(DISTINCT mdr_text_key) AS distinct_segments,
    count(DISTINCT mdr_report_key) AS distinct_mdrs,
    count(DISTINCT mdr_text_key) FILTER (found IS NULL) AS orphan_segments
FROM event_enrichment
LEFT JOIN (SELECT DISTINCT mdr_text_key, true AS found FROM event_narrative) USING (mdr_text_key)
