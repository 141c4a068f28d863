WITH slices AS (
    SELECT *, to_json(event) AS fields, unnest([
        'all', 'event_type', 'report_year', 'report_source_code', 'reporter_occupation',
        'date_received', 'brand_name', 'generic_name', 'product_code', 'device_class',
        'medical_specialty', 'manufacturer_name', 'patient_sex'
    ]) AS dimension
    FROM counted_events AS event
)
SELECT
    dimension, fields ->> dimension AS dimension_value,
    count(mdr_report_key) AS report_count, count(death) AS death_count,
    count(injury) AS injury_count, count(malfunction) AS malfunction_count,
    avg(plausible_lag) AS avg_reporting_lag
FROM (SELECT * FROM slices UNION ALL BY NAME SELECT 'all' AS dimension)
GROUP BY ALL
