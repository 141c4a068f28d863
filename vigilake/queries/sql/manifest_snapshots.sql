WITH captures AS (
    SELECT
        captured_at,
        max(export_date) AS export_date,
        sum(total_records)::BIGINT AS total_records,
        coalesce(sum(len(entries)), 0)::BIGINT AS partition_count,
        lag(captured_at) OVER (ORDER BY captured_at) AS previous
    FROM manifest_endpoints
    GROUP BY captured_at
),
earlier AS (
    SELECT captures.captured_at, partition_id, manifest_records AS earlier_records
    FROM captures
    JOIN manifest_entries AS entry ON entry.captured_at = previous
),
changes AS (
    SELECT
        captured_at,
        count(*) FILTER (earlier_records IS NULL) AS added,
        count(*) FILTER (manifest_records IS NULL) AS dropped,
        count(*) FILTER (manifest_records <> earlier_records) AS resized
    FROM manifest_entries
    FULL JOIN earlier USING (captured_at, partition_id)
    GROUP BY captured_at
)
SELECT
    captures.* EXCLUDE (previous),
    CASE WHEN previous IS NOT NULL THEN coalesce(added, 0) END AS files_added,
    CASE WHEN previous IS NOT NULL THEN coalesce(dropped, 0) END AS files_dropped,
    CASE WHEN previous IS NOT NULL THEN coalesce(resized, 0) END AS files_resized
FROM captures
LEFT JOIN changes USING (captured_at)
