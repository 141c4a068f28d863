WITH counts AS (
    SELECT field_name, if(written <> '', written, '(blank)') AS category, count(*) AS n
    FROM (
        SELECT 'event_type' AS field_name, event_type AS written FROM fact_adverse_event
        UNION ALL SELECT 'report_source_code', report_source_code FROM fact_adverse_event
        UNION ALL SELECT 'device_class', device_class FROM dim_device
    )
    GROUP BY ALL
)
SELECT *, floor(10000 * n / sum(n) OVER (PARTITION BY field_name) + 0.5) / 100 AS pct
FROM counts
