-- Patient codes with a number that tells their patient rows apart.
WITH patients AS (SELECT *, row_number() OVER () AS patient_row FROM patient_outcome),
lists AS (
    SELECT *,
        unnest(['problem', 'outcome']) AS code_kind,
        unnest([patient_problems, outcome_codes]) AS codes
    FROM patients
),
items AS (
    SELECT *, unnest(json_extract(codes, '$[*]') || json_extract(codes, '$[*][*]')) AS item
    FROM lists
)
SELECT mdr_report_key, patient_sequence_number, code_kind, trim(item ->> '$', ' ') AS code,
    patient_row
FROM items
WHERE json_type(item) = 'VARCHAR' AND code <> ''
