SELECT
    product_code, manufacturer_name, report_year, patient_sex,
    count(mdr_report_key) AS report_count, count(death) AS death_count,
    count(injury) AS injury_count, count(malfunction) AS malfunction_count,
    avg(plausible_lag) AS avg_reporting_lag
FROM counted_events
WHERE device_class = '3'
GROUP BY ALL
