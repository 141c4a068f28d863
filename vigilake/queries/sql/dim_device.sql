SELECT
    report_key AS mdr_report_key,
    item ->> '$.device_sequence_number' AS device_sequence_number,
    item ->> '$.brand_name' AS brand_name,
    item ->> '$.generic_name' AS generic_name,
    item ->> '$.manufacturer_d_name' AS device_manufacturer_name,
    item ->> '$.model_number' AS model_number,
    item ->> '$.catalog_number' AS catalog_number,
    item ->> '$.lot_number' AS lot_number,
    item ->> '$.device_report_product_code' AS product_code,
    item ->> '$.implant_flag' AS implant_flag,
    item ->> '$.udi_di' AS udi_di,
    item ->> '$.openfda.device_class' AS device_class,
    item ->> '$.openfda.device_name' AS openfda_device_name,
    item ->> '$.openfda.medical_specialty_description' AS medical_specialty,
    item ->> '$.openfda.regulation_number' AS regulation_number,
    _partition
FROM (SELECT report_key, _partition, unnest(report -> '$.device[*]') AS item FROM parsed_reports)
