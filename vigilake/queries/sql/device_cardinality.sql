SELECT
    count(DISTINCT product_code) AS distinct_product_codes,
    count(DISTINCT brand_name) AS distinct_brands,
    count(DISTINCT device_manufacturer_name) AS distinct_device_mfrs,
    count(DISTINCT medical_specialty) AS distinct_specialties
FROM dim_device
