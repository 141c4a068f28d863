SELECT
    report_key AS mdr_report_key,
    item ->> '$.patient_sequence_number' AS patient_sequence_number,
    item ->> '$.patient_age' AS patient_age,
    item ->> '$.patient_sex' AS patient_sex,
    item ->> '$.patient_weight' AS patient_weight,
    (item -> '$.patient_problems')::VARCHAR AS patient_problems,
    (item -> '$.sequence_number_outcome')::VARCHAR AS outcome_codes,
    _partition
FROM (SELECT report_key, _partition, unnest(report -> '$.patient[*]') AS item FROM parsed_reports)
