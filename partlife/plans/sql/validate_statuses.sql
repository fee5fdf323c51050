-- Every distinct raw status of four sources checked against the status master of its type.
WITH src AS (
    SELECT 'item_journey' AS source_table, status AS raw_status, 'INVENTORY' AS t FROM item_journey
    UNION ALL SELECT 'inventory_item', status, 'INVENTORY' FROM inventory_item
    UNION ALL SELECT 'work_order', current_status, 'WORK' FROM work_order
    UNION ALL SELECT 'work_order_history', status, 'WORK' FROM work_order_history
), counts AS (
    SELECT source_table, t, raw_status, count(*) AS row_count FROM src GROUP BY source_table, t, raw_status
), ms AS (
    SELECT nullif(upper(regexp_replace(trim(status_type), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS t, status_code AS code, status_code AS raw_key, nullif(upper(regexp_replace(trim(status_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS clean_key FROM mtr_status
    UNION ALL
    SELECT nullif(upper(regexp_replace(trim(status_type), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS t, status_code AS code, status_name AS raw_key, nullif(upper(regexp_replace(trim(status_name), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS clean_key FROM mtr_status
), ex AS (
    SELECT t, raw_key, min(code) AS code FROM ms WHERE raw_key IS NOT NULL AND code IS NOT NULL GROUP BY t, raw_key
), nm AS (
    SELECT t, clean_key, min(code) AS code FROM ms WHERE clean_key IS NOT NULL AND code IS NOT NULL GROUP BY t, clean_key
)
SELECT c.source_table, c.raw_status, c.row_count,
    CASE WHEN c.raw_status IS NULL OR regexp_replace(c.raw_status, '[\t\n\v\f\r ]', '', 'g') = '' THEN 'EMPTY'
         WHEN ex.code IS NOT NULL THEN 'EXACT'
         WHEN nm.code IS NOT NULL THEN 'NORMALIZED_CASE_OR_SPACE'
         ELSE 'NOT_FOUND_REVIEW_CANDIDATE' END AS match_status,
    CASE WHEN c.raw_status IS NULL OR regexp_replace(c.raw_status, '[\t\n\v\f\r ]', '', 'g') = '' THEN NULL
         ELSE coalesce(ex.code, nm.code) END AS matched_code
FROM counts c
LEFT JOIN ex ON ex.t = c.t AND ex.raw_key = c.raw_status
LEFT JOIN nm ON nm.t = c.t AND nm.clean_key = nullif(upper(regexp_replace(trim(c.raw_status), '[\t\n\v\f\r ]+', ' ', 'g')), '')
