WITH reports AS (
    SELECT
        count(device.mdr_report_key) AS devices,
        count(DISTINCT brand_name) AS brands,
        count(DISTINCT device_manufacturer_name) AS manufacturers
    FROM (SELECT DISTINCT mdr_report_key FROM fact_adverse_event WHERE mdr_report_key IS NOT NULL)
    LEFT JOIN dim_device AS device USING (mdr_report_key)
    GROUP BY mdr_report_key
)
SELECT
    count(*) AS total_reports,
    count(*) FILTER (devices > 1) AS multi_device_reports,
    count(*) FILTER (brands > 1) AS multi_brand_reports,
    count(*) FILTER (manufacturers > 1) AS multi_manufacturer_reports,
    100 * multi_brand_reports / nullif(total_reports, 0) AS pct_multi_brand
FROM reports
