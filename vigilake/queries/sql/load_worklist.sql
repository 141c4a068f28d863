SELECT
    partition_id,
    ordinal,
    CASE
        WHEN ledger.partition_id IS NULL THEN 'new'
        WHEN status <> 'LOADED' THEN 'not_loaded'
        WHEN listed.manifest_records <> ledger.manifest_records THEN 'count_changed'
        WHEN listed.export_date IS DISTINCT FROM ledger.export_date THEN 'export_changed'
        ELSE 'current'
    END AS reason,
    reason IN ('new', 'not_loaded') AS in_backfill,
    reason IN ('new', 'not_loaded', 'count_changed') AS in_count_sync,
    reason <> 'current' AS in_sync
FROM manifest_files AS listed
LEFT JOIN load_control AS ledger USING (partition_id)
