-- The part of each manifest page that lists the report archives.
SELECT
    page_id,
    captured_at,
    TRY_CAST(raw_manifest AS JSON) -> '$.results.device.event' AS endpoint,
    TRY_CAST(endpoint ->> '$.export_date' AS DATE) AS export_date,
    TRY_CAST(endpoint ->> '$.total_records' AS BIGINT) AS total_records,
    endpoint -> '$.partitions[*]' AS entries
FROM manifest_pages
