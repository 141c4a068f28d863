WITH buckets AS (
    SELECT
        min_length,
        (SELECT count(*) FROM event_narrative WHERE narrative_length >= min_length) AS at_least,
        (SELECT nullif(count(*), 0) FROM event_narrative) AS total
    FROM (SELECT unnest([0, 20, 40, 100, 250, 500, 1000, 4001]) AS min_length)
)
SELECT
    min_length,
    at_least - lead(at_least, 1, 0) OVER (ORDER BY min_length) AS segments,
    floor(10000 * segments / total + 0.5) / 100 AS pct,
    floor(10000 * at_least / total + 0.5) / 100 AS pct_at_least
FROM buckets
