SELECT *, floor(10000 * missing / nullif(total, 0) + 0.5) / 100 AS pct_missing
FROM (
    SELECT
        'event_type' AS field_name, count(*) AS total,
        count(*) FILTER (coalesce(event_type, '') = '') AS missing
    FROM fact_adverse_event
    UNION ALL
    SELECT 'date_received', count(*), count(*) - count(date_received) FROM fact_adverse_event
    UNION ALL
    SELECT 'manufacturer_name', count(*), count(*) - count(manufacturer_name)
    FROM fact_adverse_event
    UNION ALL
    SELECT 'product_code', count(*), count(*) - count(nullif(product_code, '')) FROM dim_device
    UNION ALL
    SELECT 'brand_name', count(*), count(*) - count(nullif(brand_name, '')) FROM dim_device
    UNION ALL
    SELECT 'outcome_codes', count(*), count(*) - (
        SELECT count(DISTINCT patient_row) FROM numbered_patient_codes WHERE code_kind = 'outcome'
    )
    FROM patient_outcome
)
