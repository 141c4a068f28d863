SELECT row_number() OVER (ORDER BY affected_report_count DESC, device_problem)::INT AS place, *
FROM (
    SELECT device_problem, count(DISTINCT mdr_report_key) AS affected_report_count
    FROM problem_star
    WHERE concat_ws('|', brand_name, generic_name) ILIKE '%insulin pump%' AND device_problem <> ''
    GROUP BY ALL
)
QUALIFY place <= 10
