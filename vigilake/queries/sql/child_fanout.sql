WITH per_key AS (SELECT table_name, mdr_report_key, count(*) AS n FROM curated_rows GROUP BY ALL)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    count(mdr_report_key) AS reports,
    coalesce(max(n) FILTER (mdr_report_key IS NOT NULL), 0) AS max_rows,
    row_count / (SELECT nullif(count(*), 0) FROM fact_adverse_event) AS rows_per_event,
    100 * sum(if(mdr_report_key IS NULL, 0, n - 1)) / sum(n) AS pct_surplus
FROM (
    SELECT unnest(['dim_device', 'event_narrative', 'patient_outcome', 'bridge_device_problem'])
) AS children(table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
