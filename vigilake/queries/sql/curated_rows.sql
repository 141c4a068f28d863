-- The table, partition and report key of every row of the star schema.
SELECT 'fact_adverse_event' AS table_name, _partition, mdr_report_key FROM fact_adverse_event
UNION ALL SELECT 'dim_device', _partition, mdr_report_key FROM dim_device
UNION ALL SELECT 'event_narrative', _partition, mdr_report_key FROM event_narrative
UNION ALL SELECT 'patient_outcome', _partition, mdr_report_key FROM patient_outcome
UNION ALL SELECT 'bridge_device_problem', _partition, mdr_report_key FROM bridge_device_problem
