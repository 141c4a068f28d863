WITH mentioning AS (
    SELECT mdr_report_key, product_code, count(*) OVER (PARTITION BY product_code) AS code_reports
    FROM (
        SELECT DISTINCT mdr_report_key
        FROM event_narrative
        WHERE narrative_text ILIKE '%device migration%' AND mdr_report_key IS NOT NULL
    )
    LEFT JOIN device_primary USING (mdr_report_key)
)
SELECT product_code, code AS outcome, count(DISTINCT mdr_report_key) AS reports, code_reports
FROM mentioning
LEFT JOIN (SELECT * FROM patient_codes WHERE code_kind = 'outcome') USING (mdr_report_key)
GROUP BY ALL
