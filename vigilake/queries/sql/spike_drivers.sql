WITH report_values AS (
    SELECT mdr_report_key, 'brand' AS driver_kind, brand_name AS driver_value FROM device_primary
    UNION
    SELECT mdr_report_key, 'lot', lot_number
    FROM dim_device SEMI JOIN device_primary USING (mdr_report_key, product_code)
    UNION
    SELECT mdr_report_key, 'problem', device_problem FROM bridge_device_problem
),
monthly AS (
    SELECT
        product_code, date_trunc('month', date_received)::DATE AS month_start, driver_kind,
        driver_value, count(DISTINCT mdr_report_key) AS reports, min(mdr_report_key) AS cited
    FROM event_star
    JOIN report_values USING (mdr_report_key)
    WHERE driver_value <> ''
    GROUP BY ALL
),
compared AS (
    SELECT now.*, spike.reports AS spike_reports, (
        SELECT coalesce(sum(past.reports), 0)::BIGINT
        FROM monthly AS past
        WHERE past.product_code = now.product_code
            AND past.driver_kind = now.driver_kind
            AND past.driver_value = now.driver_value
            AND date_diff('month', past.month_start, now.month_start) BETWEEN 1 AND 12
    ) AS baseline_reports
    FROM monthly AS now
    JOIN spike_detection AS spike
        ON series_kind = 'product_code'
        AND series_value = product_code
        AND spike.month_start = now.month_start
)
SELECT
    product_code, month_start, spike_reports, driver_kind, driver_value,
    row_number() OVER (
        PARTITION BY product_code, month_start, driver_kind
        ORDER BY 12 * reports - baseline_reports DESC, driver_value
    )::INT AS place,
    reports, baseline_reports, cited AS mdr_report_key
FROM compared
