SELECT
    product_code, report_year,
    count(mdr_report_key) AS report_count, count(death) AS death_count,
    avg(plausible_lag) AS avg_reporting_lag,
    count(DISTINCT mdr_report_key) FILTER (
        mdr_report_key IN (SELECT mdr_report_key FROM bridge_device_problem)
    ) AS affected_report_count
FROM counted_events
GROUP BY product_code, report_year
