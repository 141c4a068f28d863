SELECT status, count(*) AS partitions, sum(loaded_records)::BIGINT AS rows_loaded
FROM load_control
GROUP BY ALL
