SELECT
    DATE '2023-07-01' AS from_date, DATE '2026-06-30' AS to_date,
    count(*) AS report_count, count(DISTINCT mdr_report_key) AS distinct_reports
FROM recent_infusion_pump_events
WHERE event_type = 'Malfunction'
