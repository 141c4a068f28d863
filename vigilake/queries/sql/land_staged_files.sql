SELECT
    report_key, _partition, _export_date, _src_file,
    report ->> '$.event_type' AS event_type,
    coalesce(json_array_length(report, '$.mdr_text'), 0)::INT AS text_count
FROM reports_after_landing
