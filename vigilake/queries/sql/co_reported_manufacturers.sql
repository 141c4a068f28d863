SELECT
    a.device_manufacturer_name AS manufacturer_a,
    b.device_manufacturer_name AS manufacturer_b,
    count(DISTINCT mdr_report_key) AS shared_reports
FROM dim_device AS a
JOIN dim_device AS b USING (mdr_report_key)
WHERE '' < manufacturer_a AND manufacturer_a < manufacturer_b
GROUP BY ALL
