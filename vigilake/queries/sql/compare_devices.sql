WITH brands AS (
    SELECT
        product_code, brand_name,
        row_number() OVER (
            PARTITION BY product_code ORDER BY count(*) DESC, brand_name
        )::INT AS brand_rank,
        count(*) AS report_count, count(death) AS death_count,
        count(injury) AS injury_count, count(malfunction) AS malfunction_count
    FROM counted_events
    WHERE product_code <> '' AND brand_name <> ''
    GROUP BY product_code, brand_name
    QUALIFY count(*) OVER (PARTITION BY product_code) > 1
),
problems AS (
    SELECT product_code, brand_name, device_problem, count(DISTINCT mdr_report_key) AS reports
    FROM problem_star
    WHERE device_problem <> ''
    GROUP BY product_code, brand_name, device_problem
    QUALIFY row_number() OVER (
        PARTITION BY product_code, brand_name ORDER BY reports DESC, device_problem
    ) = 1
)
SELECT brands.*, device_problem AS top_problem, coalesce(reports, 0) AS top_problem_reports
FROM brands
LEFT JOIN problems USING (product_code, brand_name)
