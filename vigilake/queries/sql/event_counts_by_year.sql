SELECT
    report_year, count(*) AS report_count, count(death) AS death_count,
    count(injury) AS injury_count, count(malfunction) AS malfunction_count
FROM counted_events
WHERE contains(device_names, 'coronary stent')
GROUP BY ALL
