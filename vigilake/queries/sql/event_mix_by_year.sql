SELECT report_year, if(event_type <> '', event_type, '(blank)') AS event_type, count(*) AS n
FROM fact_adverse_event
WHERE report_year BETWEEN 2010 AND 2026
GROUP BY ALL
