SELECT mdr_report_key, device_problem, event.* EXCLUDE (mdr_report_key, reporting_lag_days)
FROM bridge_device_problem
LEFT JOIN event_star AS event USING (mdr_report_key)
