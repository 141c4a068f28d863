WITH landed AS (SELECT _partition AS partition_id, count(*) AS n FROM raw_device_event GROUP BY ALL)
SELECT
    partition_id, listed.manifest_records, status, loaded_records,
    coalesce(n, 0) AS raw_rows,
    coalesce(status = 'LOADED' AND loaded_records <> raw_rows, false) AS ledger_mismatch,
    coalesce(status = 'LOADED' AND listed.manifest_records <> raw_rows, false) AS manifest_mismatch,
    ordinal IS NOT NULL AND status IS DISTINCT FROM 'LOADED' AS not_loaded,
    ordinal IS NULL AS orphan
FROM manifest_files AS listed
FULL JOIN load_control USING (partition_id)
FULL JOIN landed USING (partition_id)
WHERE ledger_mismatch OR manifest_mismatch OR not_loaded OR orphan
