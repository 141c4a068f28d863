WITH months AS (
    SELECT
        series_kind, series_value, date_trunc('month', date_received)::DATE AS month_start,
        count(DISTINCT mdr_report_key) AS reports
    FROM (
        SELECT *, 'product_code' AS series_kind, product_code AS series_value FROM event_star
        UNION ALL BY NAME
        SELECT *, 'problem' AS series_kind, device_problem AS series_value FROM problem_star
    )
    WHERE series_value <> '' AND date_received IS NOT NULL
    GROUP BY ALL
),
baselines AS (
    SELECT
        now.series_kind, now.series_value, now.month_start, now.reports,
        avg(coalesce(past.reports, 0)) AS baseline_mean,
        stddev_samp(coalesce(past.reports, 0)) AS baseline_sd
    FROM (SELECT *, unnest(range(1, 13))::INT AS back FROM months) AS now
    LEFT JOIN months AS past
        ON past.series_kind = now.series_kind
        AND past.series_value = now.series_value
        AND past.month_start = now.month_start - to_months(back)
    GROUP BY ALL
)
SELECT *, (reports - baseline_mean) / greatest(baseline_sd, 1) AS z_score
FROM baselines
WHERE round(z_score, 6) >= 3
