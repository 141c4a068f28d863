SELECT
    mdr_text_key, mdr_report_key, narrative_text, text_type_code, redaction_flag,
    event_type, report_year, report_number,
    product_code, brand_name, medical_specialty, device_class,
    format(
        '{} - {}, {}',
        coalesce(brand_name, '(unknown device)'),
        coalesce(event_type, '?'),
        coalesce(report_year::VARCHAR, '?')
    ) AS citation_title,
    format(
        'https://api.reports.example/device/event.json?search=mdr_report_key:{}&limit=1',
        mdr_report_key
    ) AS source_url
FROM event_narrative
JOIN fact_adverse_event USING (mdr_report_key)
LEFT JOIN device_primary USING (mdr_report_key)
WHERE narrative_length >= 20
