-- Cleaned twin of each journey code and name column.
SELECT journey_id,
    nullif(upper(regexp_replace(trim(item_category), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS item_category_clean,
    nullif(upper(regexp_replace(trim(item_type), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS item_type_clean,
    nullif(upper(regexp_replace(trim(item_model_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS item_model_code_clean,
    nullif(upper(regexp_replace(trim(item_pairing_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS item_pairing_code_clean,
    nullif(upper(regexp_replace(trim(host_serial_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS host_serial_code_clean,
    nullif(upper(regexp_replace(trim(client), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS client_clean,
    nullif(upper(regexp_replace(trim(wo_type), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS wo_type_clean,
    nullif(upper(regexp_replace(trim(wo_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS wo_code_clean,
    nullif(upper(regexp_replace(trim(place), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS place_clean,
    nullif(upper(regexp_replace(trim(activity), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS activity_clean,
    nullif(upper(regexp_replace(trim(status), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS status_clean
FROM item_journey
