SELECT DISTINCT ON (mdr_report_key)
    mdr_report_key, brand_name, generic_name, device_manufacturer_name, product_code,
    device_class, medical_specialty
FROM dim_device
ORDER BY device_sequence_number, brand_name, product_code, generic_name,
    device_manufacturer_name, device_class, medical_specialty
