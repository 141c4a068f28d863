WITH counts AS (
    SELECT date_trunc('quarter', date_received)::DATE AS quarter_start, count(*) AS n
    FROM fact_adverse_event
    WHERE date_received IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(
        generate_series(min(quarter_start), max(quarter_start), INTERVAL 3 MONTH)
    )::DATE AS quarter_start
    FROM counts
),
quarters AS (
    SELECT
        quarter_start,
        coalesce(n, 0) AS mdr_count,
        lag(coalesce(n, 0)) OVER (ORDER BY quarter_start) AS previous
    FROM calendar
    LEFT JOIN counts USING (quarter_start)
)
SELECT
    quarter_start,
    mdr_count,
    mdr_count - previous AS change,
    100 * (mdr_count - previous) / nullif(previous, 0) AS pct_change,
    sum(mdr_count) OVER (ORDER BY quarter_start)::BIGINT AS running_total
FROM quarters
