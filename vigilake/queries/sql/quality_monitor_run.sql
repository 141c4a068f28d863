WITH today AS (
    SELECT
        unnest(['row_count', 'duplicate_count', 'null_count', 'null_count', 'freshness_days'])
            AS metric_name,
        unnest([NULL, 'mdr_report_key', 'event_type', 'date_received', '_export_date'])
            AS column_name,
        TIMESTAMP '2026-07-27 14:00:00' AS measurement_time,
        unnest([
            count(*),
            count(mdr_report_key) - count(DISTINCT mdr_report_key),
            count(*) - count(event_type),
            count(*) - count(date_received),
            DATE '2026-07-27' - max(_export_date)
        ]) AS metric_value
    FROM fact_adverse_event
)
SELECT *, (
    SELECT arg_max(past.metric_value, past.measurement_time)
    FROM monitor_history AS past
    WHERE past.metric_name = today.metric_name
        AND past.column_name IS NOT DISTINCT FROM today.column_name
        AND past.measurement_time < today.measurement_time
        AND past.metric_value IS NOT NULL
) AS previous_value
FROM today
