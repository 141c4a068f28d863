SELECT *
FROM (
    SELECT
        mdr_text_key,
        mdr_report_key,
        unnest(['lot_number', 'error_code', 'time_in_use']) AS field_name,
        upper(unnest([
            regexp_extract(narrative_text, '(?:^|[^A-Z])LOT (?:NUMBER |#)?([A-Z][0-9]+)', 1, 'i'),
            regexp_extract(narrative_text, 'ERROR CODE ([A-Z][0-9]+)', 1, 'i'),
            regexp_extract(narrative_text, 'AFTER ([0-9]+ (?:HOUR|DAY|WEEK|MONTH)S?)', 1, 'i')
        ])) AS field_value
    FROM event_narrative
)
WHERE field_value <> ''
