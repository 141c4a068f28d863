WITH results(section, key_names, cells) AS (
    SELECT 'volume_by_year', ['report_year'], to_json(r) FROM volume_by_year AS r
    UNION ALL
    SELECT 'category_distribution', ['field_name', 'category'], to_json(r)
    FROM category_distribution AS r
    UNION ALL SELECT 'field_completeness', ['field_name'], to_json(r) FROM field_completeness AS r
    UNION ALL SELECT 'device_cardinality', [], to_json(r) FROM device_cardinality AS r
    UNION ALL
    SELECT 'top_specialties', ['list_name', 'medical_specialty'], to_json(r)
    FROM top_specialties AS r
    UNION ALL SELECT 'narrative_profile', ['text_type_code'], to_json(r) FROM narrative_profile AS r
    UNION ALL SELECT 'lag_profile', [], to_json(r) FROM lag_profile AS r
    UNION ALL SELECT 'duplicate_key_audit', [], to_json(r) FROM duplicate_key_audit AS r
    UNION ALL SELECT 'load_reconciliation', [], to_json(r) FROM load_reconciliation AS r
),
figures AS (
    SELECT *, [(cells ->> k) FOR k IN key_names] AS key_values, unnest(json_keys(cells)) AS measure
    FROM results
)
SELECT
    section,
    CASE
        WHEN len(key_names) = 0 THEN ''
        WHEN list_count(key_values) = len(key_names) THEN array_to_string(key_values, '|')
    END AS item,
    measure,
    (cells ->> measure)::DOUBLE AS amount
FROM figures
WHERE NOT list_contains(key_names || ['earliest_report', 'latest_report'], measure)
