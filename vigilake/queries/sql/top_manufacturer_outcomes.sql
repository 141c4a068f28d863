WITH items AS (
    SELECT 'device_problem' AS section, device_problem AS item, mdr_report_key
    FROM bridge_device_problem
    UNION ALL
    SELECT if(code_kind = 'problem', 'patient_problem', 'outcome'), code, mdr_report_key
    FROM patient_codes
)
SELECT section, item, manufacturer_name, count(DISTINCT mdr_report_key) AS reports
FROM counted_events
JOIN items USING (mdr_report_key)
WHERE contains(device_names, 'surgical stapler')
    AND manufacturer_name = (SELECT manufacturer_name FROM top_manufacturers WHERE place = 1)
GROUP BY ALL
