SELECT
    product_code, failure_mode, severity_bucket,
    count(*) AS segments, count(DISTINCT mdr_report_key) AS reports
FROM (
    SELECT DISTINCT ON (mdr_text_key) mdr_text_key, failure_mode, severity_bucket
    FROM event_enrichment
    ORDER BY enriched_at DESC, failure_mode NULLS LAST, severity_bucket NULLS LAST
)
JOIN (SELECT mdr_text_key, min(mdr_report_key) AS mdr_report_key FROM event_narrative GROUP BY ALL)
    USING (mdr_text_key)
LEFT JOIN device_primary USING (mdr_report_key)
GROUP BY ALL
