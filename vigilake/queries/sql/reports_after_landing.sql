-- The raw table once the newest good deliveries have replaced their partitions.
SELECT * FROM delivered_reports
UNION ALL BY NAME
SELECT * FROM parsed_reports
WHERE _partition NOT IN (SELECT partition_id FROM newest_good_deliveries)
