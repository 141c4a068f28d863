SELECT
    text_type_code,
    count(*) AS segments,
    floor(avg(narrative_length) + 0.5)::BIGINT AS avg_len,
    quantile_cont(narrative_length::DOUBLE, 0.5) AS median_len,
    floor(10000 * count(*) FILTER (redaction_flag) / count(*) + 0.5) / 100 AS pct_redacted
FROM event_narrative
GROUP BY ALL
