SELECT
    report_key AS mdr_report_key,
    item ->> '$.mdr_text_key' AS mdr_text_key,
    item ->> '$.text_type_code' AS text_type_code,
    item ->> '$.text' AS narrative_text,
    length(narrative_text)::INT AS narrative_length,
    regexp_matches(narrative_text, '\([bB]\)\([46]\)') AS redaction_flag,
    _partition
FROM (SELECT report_key, _partition, unnest(report -> '$.mdr_text[*]') AS item FROM parsed_reports)
WHERE narrative_text IS NOT NULL
