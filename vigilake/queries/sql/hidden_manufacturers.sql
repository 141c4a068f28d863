SELECT
    named.device_manufacturer_name,
    count(DISTINCT mdr_report_key) AS hidden_reports,
    row_number() OVER (ORDER BY hidden_reports DESC, named.device_manufacturer_name)::INT AS place
FROM dim_device AS named
JOIN device_primary AS shown USING (mdr_report_key)
WHERE named.device_manufacturer_name IS NOT NULL
    AND named.device_manufacturer_name IS DISTINCT FROM shown.device_manufacturer_name
GROUP BY named.device_manufacturer_name
