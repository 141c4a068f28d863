SELECT
    count(*) AS searchable_rows,
    count(DISTINCT mdr_text_key) AS distinct_ids,
    count(*) - count(mdr_text_key) AS null_ids,
    count(mdr_text_key) FILTER (copy_no = 2) AS repeated_ids,
    searchable_rows = distinct_ids AS passed
FROM (
    SELECT mdr_text_key, row_number() OVER (PARTITION BY mdr_text_key) AS copy_no
    FROM event_narrative
    WHERE narrative_length >= 20
)
