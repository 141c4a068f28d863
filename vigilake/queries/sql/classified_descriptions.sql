-- The classified event descriptions that have both keys.
SELECT *
FROM classified_segments
WHERE text_type_code = 'Description of Event or Problem'
    AND mdr_text_key IS NOT NULL
    AND mdr_report_key IS NOT NULL
