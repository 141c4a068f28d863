SELECT
    (SELECT count(*) FROM raw_device_event) AS raw_rows,
    (SELECT count(*) FROM fact_adverse_event) AS fact_rows,
    sum(loaded_records) FILTER (status = 'LOADED')::BIGINT AS control_loaded,
    count(*) FILTER (status = 'LOADED') AS partitions_loaded,
    count(*) FILTER (status = 'FAILED') AS partitions_failed,
    (SELECT max(total_records) FROM manifest_snapshots) AS manifest_total
FROM load_control
