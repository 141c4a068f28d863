SELECT
    request_id, facet, facet_value,
    count(*) AS segments,
    count(DISTINCT mdr_report_key) AS reports,
    count(*) FILTER (redaction_flag) AS redacted,
    min(hit_rank) AS best_rank
FROM (
    SELECT *,
        unnest(['product_code', 'brand_name', 'event_type']) AS facet,
        unnest([product_code, brand_name, event_type]) AS facet_value
    FROM filtered_search
)
GROUP BY ALL
