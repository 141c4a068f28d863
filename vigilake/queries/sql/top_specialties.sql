SELECT
    list_name,
    medical_specialty,
    row_number() OVER (
        PARTITION BY list_name ORDER BY count(*) DESC, medical_specialty
    )::INT AS place,
    count(*) AS device_rows
FROM (
    SELECT 'all' AS list_name, * FROM dim_device WHERE medical_specialty IS NOT NULL
    UNION ALL SELECT 'known', * FROM dim_device WHERE medical_specialty NOT IN ('', 'Unknown')
)
GROUP BY list_name, medical_specialty
QUALIFY place <= if(list_name = 'all', 20, 15)
