SELECT
    segment.* EXCLUDE (_partition),
    event_type, date_received, report_year, reporter_occupation_code,
    device.* EXCLUDE (mdr_report_key)
FROM event_narrative AS segment
JOIN fact_adverse_event USING (mdr_report_key)
LEFT JOIN device_primary AS device USING (mdr_report_key)
