WITH cohort AS (SELECT DISTINCT mdr_report_key FROM recent_infusion_pump_events),
items AS (
    SELECT 'event_type' AS section, event_type AS item, mdr_report_key
    FROM recent_infusion_pump_events
    UNION ALL SELECT 'problem', device_problem, mdr_report_key FROM bridge_device_problem
    UNION ALL SELECT 'outcome', code, mdr_report_key FROM patient_codes WHERE code_kind = 'outcome'
)
SELECT section, item, count(DISTINCT mdr_report_key) AS reports
FROM items
JOIN cohort USING (mdr_report_key)
GROUP BY ALL
UNION ALL BY NAME (
    SELECT
        'narrative' AS section, mdr_text_key AS item,
        mdr_report_key, report_number, citation_title, source_url
    FROM description_documents
    JOIN cohort USING (mdr_report_key)
    ORDER BY report_year DESC NULLS LAST, mdr_text_key
    LIMIT 10
)
