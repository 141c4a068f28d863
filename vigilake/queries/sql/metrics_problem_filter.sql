SELECT
    medical_specialty,
    count(*) AS report_count, count(death) AS death_count,
    count(injury) AS injury_count, count(malfunction) AS malfunction_count,
    avg(plausible_lag) AS avg_reporting_lag
FROM counted_events
WHERE mdr_report_key IN (
    SELECT mdr_report_key FROM bridge_device_problem WHERE device_problem IN ('Leak', 'Crack')
)
GROUP BY ALL
