-- Row count, surplus identical rows, surplus non-NULL first-column keys and NULL first-column keys per source table.
SELECT 'item_journey' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM item_journey)) AS duplicate_rows,
       count(journey_id) - count(DISTINCT journey_id) AS duplicate_keys, count(*) - count(journey_id) AS null_keys, 'OK' AS status
FROM item_journey
UNION ALL
SELECT 'inventory_item' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_item)) AS duplicate_rows,
       count(item_id) - count(DISTINCT item_id) AS duplicate_keys, count(*) - count(item_id) AS null_keys, 'OK' AS status
FROM inventory_item
UNION ALL
SELECT 'work_order' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM work_order)) AS duplicate_rows,
       count(wo_id) - count(DISTINCT wo_id) AS duplicate_keys, count(*) - count(wo_id) AS null_keys, 'OK' AS status
FROM work_order
UNION ALL
SELECT 'work_order_history' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM work_order_history)) AS duplicate_rows,
       count(wo_history_id) - count(DISTINCT wo_history_id) AS duplicate_keys, count(*) - count(wo_history_id) AS null_keys, 'OK' AS status
FROM work_order_history
UNION ALL
SELECT 'mtbf_record' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mtbf_record)) AS duplicate_rows,
       count(mtbf_id) - count(DISTINCT mtbf_id) AS duplicate_keys, count(*) - count(mtbf_id) AS null_keys, 'OK' AS status
FROM mtbf_record
UNION ALL
SELECT 'item_request_out' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM item_request_out)) AS duplicate_rows,
       count(item_request_out_id) - count(DISTINCT item_request_out_id) AS duplicate_keys, count(*) - count(item_request_out_id) AS null_keys, 'OK' AS status
FROM item_request_out
UNION ALL
SELECT 'mtr_item' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mtr_item)) AS duplicate_rows,
       count(item_model_code) - count(DISTINCT item_model_code) AS duplicate_keys, count(*) - count(item_model_code) AS null_keys, 'OK' AS status
FROM mtr_item
UNION ALL
SELECT 'mtr_location' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mtr_location)) AS duplicate_rows,
       count(location_code) - count(DISTINCT location_code) AS duplicate_keys, count(*) - count(location_code) AS null_keys, 'OK' AS status
FROM mtr_location
UNION ALL
SELECT 'mtr_client' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mtr_client)) AS duplicate_rows,
       count(client_code) - count(DISTINCT client_code) AS duplicate_keys, count(*) - count(client_code) AS null_keys, 'OK' AS status
FROM mtr_client
UNION ALL
SELECT 'mtr_status' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mtr_status)) AS duplicate_rows,
       count(status_code) - count(DISTINCT status_code) AS duplicate_keys, count(*) - count(status_code) AS null_keys, 'OK' AS status
FROM mtr_status
UNION ALL
SELECT 'mtr_work_type' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mtr_work_type)) AS duplicate_rows,
       count(work_type_code) - count(DISTINCT work_type_code) AS duplicate_keys, count(*) - count(work_type_code) AS null_keys, 'OK' AS status
FROM mtr_work_type
UNION ALL
SELECT 'text_mapping' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM text_mapping)) AS duplicate_rows,
       count(source_value) - count(DISTINCT source_value) AS duplicate_keys, count(*) - count(source_value) AS null_keys, 'OK' AS status
FROM text_mapping
