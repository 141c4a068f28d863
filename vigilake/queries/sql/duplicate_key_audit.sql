SELECT
    count(*) AS total_rows,
    count(*) - count(report_key) AS null_keys,
    count(*) FILTER (copy_no = 2) AS duplicate_keys,
    count(*) - count(DISTINCT report_key) AS surplus_rows,
    surplus_rows - null_keys AS surplus_keyed_rows
FROM (
    SELECT report_key, row_number() OVER (PARTITION BY report_key) AS copy_no FROM raw_device_event
)
