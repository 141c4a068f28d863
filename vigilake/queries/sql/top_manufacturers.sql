SELECT
    row_number() OVER (ORDER BY count(*) DESC, manufacturer_name)::INT AS place,
    manufacturer_name, count(*) AS report_count, count(death) AS death_count,
    count(injury) AS injury_count, count(malfunction) AS malfunction_count
FROM counted_events
WHERE contains(device_names, 'surgical stapler') AND manufacturer_name <> ''
GROUP BY manufacturer_name
QUALIFY place <= 10
