SELECT table_name, _partition, count(*) AS row_count, count(DISTINCT mdr_report_key) AS report_keys
FROM curated_rows
GROUP BY ALL
