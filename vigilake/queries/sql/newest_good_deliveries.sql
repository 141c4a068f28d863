-- Each partition's latest delivery in which every line is blank or one JSON object.
SELECT partition_id, max(export_date) AS export_date
FROM (
    SELECT partition_id, export_date
    FROM staged_lines
    GROUP BY ALL
    HAVING bool_and(
        trim(line_text, ' ') = ''
        OR json_type(TRY_CAST(line_text AS JSON)) IS NOT DISTINCT FROM 'OBJECT'
    )
)
GROUP BY partition_id
