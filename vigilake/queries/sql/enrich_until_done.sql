SELECT
    failure_mode, severity_bucket,
    count(*) FILTER (NOT added) AS earlier_rows,
    count(*) FILTER (added) AS added_rows,
    count(DISTINCT mdr_report_key) FILTER (added) AS added_reports
FROM (
    SELECT *, false AS added FROM event_enrichment
    UNION ALL BY NAME
    SELECT *, true AS added FROM pending_labels
)
GROUP BY ALL
