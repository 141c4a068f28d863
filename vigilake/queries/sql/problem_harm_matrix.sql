SELECT
    product_code, device_problem, code AS patient_problem,
    count(DISTINCT mdr_report_key) AS reports,
    count(DISTINCT mdr_report_key) FILTER (event_type = 'Death') AS death_reports
FROM problem_star
JOIN patient_codes USING (mdr_report_key)
WHERE code_kind = 'problem' AND product_code <> '' AND device_problem <> ''
GROUP BY ALL
