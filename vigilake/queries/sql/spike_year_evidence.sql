WITH events AS (
    SELECT *
    FROM counted_events
    WHERE contains(device_names, 'coronary stent')
        AND event_type IN ('Injury', 'Malfunction')
        AND report_year IS NOT NULL
),
years AS (
    SELECT
        report_year, count(injury) AS injury_count, count(malfunction) AS malfunction_count,
        count(*) AS reports
    FROM events
    GROUP BY ALL
),
leader AS (
    SELECT now.* EXCLUDE (reports), now.reports - coalesce(past.reports, 0) AS rise
    FROM years AS now
    LEFT JOIN years AS past ON past.report_year = now.report_year - 1
    ORDER BY rise DESC, now.report_year DESC
    LIMIT 1
),
cohort AS (SELECT DISTINCT leader.*, mdr_report_key FROM events JOIN leader USING (report_year))
SELECT
    row_number() OVER (ORDER BY mdr_text_key)::INT AS place,
    cohort.report_year, injury_count, malfunction_count, rise, mdr_text_key, mdr_report_key,
    report_number, citation_title, source_url, redaction_flag, narrative_text
FROM description_documents
JOIN cohort USING (mdr_report_key)
QUALIFY place <= 10
