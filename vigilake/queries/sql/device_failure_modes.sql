WITH cohort AS (
    SELECT DISTINCT mdr_report_key
    FROM counted_events
    WHERE contains(device_names, 'insulin pump') AND malfunction = 1 AND report_year = 2025
),
modes AS (
    SELECT * FROM classified_segments WHERE text_type_code = 'Description of Event or Problem'
)
SELECT
    failure_mode,
    count(DISTINCT mdr_report_key) AS reports,
    (SELECT count(*) FROM cohort) AS malfunction_reports,
    row_number() OVER (ORDER BY reports DESC, failure_mode NULLS LAST)::INT AS place
FROM cohort
LEFT JOIN modes USING (mdr_report_key)
GROUP BY failure_mode
