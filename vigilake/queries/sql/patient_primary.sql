SELECT
    mdr_report_key,
    coalesce(min(patient_sex) FILTER (patient_sex <> ''), 'Unknown') AS patient_sex
FROM patient_outcome
GROUP BY mdr_report_key
