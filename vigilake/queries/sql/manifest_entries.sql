-- Each capture's last entry for every partition.
WITH entries AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM manifest_endpoints
),
files AS (
    SELECT *,
        entry ->> '$.file' AS file_url,
        regexp_extract(
            file_url, '/device/event/([^/]+)/device-event-([0-9]+)-of-[0-9]+', ['q', 'n']
        ) AS parts
    FROM entries
)
SELECT
    captured_at, page_id, entry_no, file_url, export_date,
    CASE WHEN parts.n <> '' THEN parts.q || '-' || parts.n
        ELSE replace(split_part(file_url, '/', -1), '.json.zip', '') END AS partition_id,
    coalesce(TRY_CAST(entry ->> '$.records' AS BIGINT), 0) AS manifest_records
FROM files
WHERE file_url IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY captured_at, partition_id ORDER BY page_id DESC, entry_no DESC
) = 1
