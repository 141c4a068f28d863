SELECT
    partition_id, row_number() OVER (ORDER BY page_id, entry_no) AS ordinal,
    file_url, manifest_records, export_date
FROM manifest_entries
WHERE captured_at = (SELECT max(captured_at) FROM manifest_pages)
