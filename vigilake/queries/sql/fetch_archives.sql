SELECT
    partition_id, file_url, http_status,
    coalesce(http_status < 400 AND content IS NOT NULL, false) AS fetched,
    CASE WHEN fetched THEN octet_length(content) END AS size_bytes,
    CASE WHEN fetched THEN sha256(content) END AS sha256
FROM manifest_files
LEFT JOIN report_archives USING (file_url)
