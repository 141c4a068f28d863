-- The reports of the newest good deliveries, shaped like parsed raw rows.
SELECT
    TRY_CAST(line_text AS JSON) AS report,
    report ->> '$.mdr_report_key' AS report_key,
    partition_id AS _partition, export_date AS _export_date, src_file AS _src_file
FROM staged_lines
JOIN newest_good_deliveries USING (partition_id, export_date)
WHERE trim(line_text, ' ') <> ''
