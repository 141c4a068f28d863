SELECT
    metric_name, column_name, measurement_time,
    max(stored.metric_value) AS metric_value,
    row_number() OVER newest_first::INT AS recency,
    max(stored.metric_value) - lead(max(stored.metric_value)) OVER newest_first AS change
FROM monitor_results AS stored
WHERE table_name = 'fact_adverse_event'
GROUP BY metric_name, column_name, measurement_time
WINDOW newest_first AS (PARTITION BY metric_name, column_name ORDER BY measurement_time DESC)
