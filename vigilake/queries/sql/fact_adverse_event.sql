WITH fields AS (
    SELECT *,
        [CASE WHEN json_type(items) = 'ARRAY' THEN coalesce(array_to_string(
            [coalesce(item, '') FOR item IN (items ->> '$[*]')], '; '), '') END
            FOR items IN [(report -> '$.source_type'), (report -> '$.type_of_report')]] AS lists,
        [CASE WHEN regexp_full_match(n, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
            THEN TRY_CAST(TRY_CAST(trim(n) AS DECIMAL(38, 0)) AS BIGINT) END
            FOR n IN (report ->> ['$.number_devices_in_event', '$.number_patients_in_event'])
        ] AS counts,
        [CASE WHEN regexp_full_match(d, '[0-9]{8}') AND d NOT LIKE '0000%'
            THEN try_strptime(d, '%Y%m%d')::DATE END
            FOR d IN (report ->> ['$.date_received', '$.date_of_event', '$.date_report'])
        ] AS dates
    FROM parsed_reports
)
SELECT
    report_key AS mdr_report_key,
    report ->> '$.event_type' AS event_type,
    report ->> '$.report_source_code' AS report_source_code,
    lists[1] AS source_type,
    report ->> '$.reporter_occupation_code' AS reporter_occupation_code,
    report ->> '$.adverse_event_flag' AS adverse_event_flag,
    report ->> '$.product_problem_flag' AS product_problem_flag,
    lists[2] AS type_of_report,
    report ->> '$.manufacturer_name' AS manufacturer_name,
    report ->> '$.report_number' AS report_number,
    counts[1] AS number_devices_in_event,
    counts[2] AS number_patients_in_event,
    dates[1] AS date_received,
    dates[2] AS date_of_event,
    dates[3] AS date_report,
    (dates[1] - dates[2])::INT AS reporting_lag_days,
    year(dates[1])::INT AS report_year,
    _partition,
    _export_date
FROM fields
