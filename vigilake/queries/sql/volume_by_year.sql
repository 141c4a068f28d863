SELECT report_year, count(*) AS mdr_count FROM fact_adverse_event GROUP BY ALL
