WITH lags AS (SELECT date_received, reporting_lag_days::DOUBLE AS days FROM fact_adverse_event)
SELECT
    min(date_received) AS earliest_report,
    max(date_received) AS latest_report,
    floor(avg(days) + 0.5)::BIGINT AS avg_lag_days,
    quantile_cont(days, 0.5) AS median_lag_days
FROM lags
WHERE days BETWEEN 0 AND 36500
