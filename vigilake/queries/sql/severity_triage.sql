WITH gravest AS (
    SELECT DISTINCT ON (mdr_report_key) mdr_report_key, severity_bucket, mdr_text_key
    FROM classified_descriptions
    WHERE severity_bucket IN ('Death', 'Serious Injury')
    ORDER BY severity_bucket = 'Death' DESC, mdr_text_key
),
coded AS (
    SELECT mdr_report_key, product_code, count(death) AS deaths, count(injury) AS injuries
    FROM counted_events
    GROUP BY ALL
)
SELECT
    mdr_report_key, severity_bucket AS text_severity,
    if(injuries > 0, 'Injury', 'Other') AS coded_as, mdr_text_key, product_code
FROM gravest
JOIN coded USING (mdr_report_key)
WHERE deaths = 0 AND (severity_bucket = 'Death' OR injuries = 0)
