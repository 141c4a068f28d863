SELECT
    product_code, date_trunc('quarter', date_received)::DATE AS quarter_start,
    breakdown, category, count(DISTINCT mdr_report_key) AS distinct_reports
FROM (
    SELECT *, 'all' AS breakdown FROM event_star
    UNION ALL BY NAME SELECT *, 'event_type' AS breakdown, event_type AS category FROM event_star
    UNION ALL BY NAME SELECT *, 'problem' AS breakdown, device_problem AS category FROM problem_star
)
WHERE product_code <> '' AND date_received IS NOT NULL
GROUP BY ALL
