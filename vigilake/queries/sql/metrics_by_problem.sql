SELECT
    device_problem, event_type, report_year,
    count(DISTINCT mdr_report_key) AS affected_report_count
FROM problem_star
GROUP BY ALL
