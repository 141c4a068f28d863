WITH partitions AS (
    SELECT _partition, bool_or(refreshed) AS refreshed
    FROM (
        SELECT _partition, false AS refreshed FROM raw_device_event
        UNION ALL SELECT partition_id, true FROM newest_good_deliveries
    )
    GROUP BY _partition
),
reports AS (SELECT *, report ->> '$.mdr_text[*].text' AS texts FROM reports_after_landing)
SELECT
    _partition,
    refreshed,
    count(_src_file) AS events,
    count(*) FILTER ((report ->> '$.event_type') = 'Death') AS deaths,
    coalesce(sum(json_array_length(report, '$.device')), 0)::BIGINT AS devices,
    coalesce(sum(list_count(texts)), 0)::BIGINT AS segments,
    coalesce(sum(json_array_length(report, '$.patient')), 0)::BIGINT AS patients,
    coalesce(sum(list_count(report ->> '$.product_problems[*]')), 0)::BIGINT AS problems,
    coalesce(sum(list_sum([length(t) FOR t IN texts])), 0)::BIGINT AS text_length
FROM partitions
LEFT JOIN reports USING (_partition)
GROUP BY ALL
