SELECT *
FROM (
    SELECT
        report_key AS mdr_report_key,
        unnest(report ->> '$.product_problems[*]') AS device_problem,
        _partition
    FROM parsed_reports
)
WHERE device_problem IS NOT NULL
