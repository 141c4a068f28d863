SELECT
    place, device_problem, affected_report_count AS problem_reports, code AS outcome,
    count(DISTINCT mdr_report_key) AS reports
FROM problem_star
JOIN top_problems USING (device_problem)
LEFT JOIN (SELECT * FROM patient_codes WHERE code_kind = 'outcome') USING (mdr_report_key)
WHERE concat_ws('|', brand_name, generic_name) ILIKE '%insulin pump%'
GROUP BY ALL
