-- Raw rows with their payload as JSON, null if it is none.
SELECT * EXCLUDE (payload), TRY_CAST(payload AS JSON) AS report
FROM raw_device_event
