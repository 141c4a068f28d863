WITH RECURSIVE brands AS (
    SELECT mdr_report_key, brand_name FROM dim_device WHERE brand_name NOT IN ('', 'UNK', 'UNKNOWN')
),
links AS (
    SELECT DISTINCT a.brand_name, b.brand_name AS linked
    FROM brands AS a
    JOIN brands AS b USING (mdr_report_key)
    WHERE a.brand_name <> b.brand_name
),
reached(origin, brand_name) AS (
    SELECT brand_name, brand_name FROM links GROUP BY ALL HAVING brand_name < min(linked)
    UNION
    SELECT origin, linked FROM reached JOIN links USING (brand_name) WHERE origin < linked
),
systems AS (SELECT brand_name, min(origin) AS system_name FROM reached GROUP BY ALL)
SELECT
    brand_name, system_name,
    count(*) OVER (PARTITION BY system_name) AS system_size,
    count(*) AS linked_brands
FROM systems
JOIN links USING (brand_name)
GROUP BY brand_name, system_name
