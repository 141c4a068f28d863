-- Event rows with what each adds to the event metrics, and their device names in lower case.
SELECT *,
    CASE WHEN event_type = 'Death' THEN 1 END AS death,
    CASE WHEN event_type = 'Injury' THEN 1 END AS injury,
    CASE WHEN event_type = 'Malfunction' THEN 1 END AS malfunction,
    CASE WHEN reporting_lag_days BETWEEN 0 AND 3650 THEN reporting_lag_days END AS plausible_lag,
    lower(concat_ws('|', brand_name, generic_name)) AS device_names
FROM event_star
