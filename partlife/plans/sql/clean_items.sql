-- Stock-register rows with master, identity and date-order checks.
WITH models AS (SELECT DISTINCT nullif(upper(regexp_replace(trim(item_model_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS m FROM mtr_item),
locs AS (SELECT DISTINCT nullif(upper(regexp_replace(trim(location_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS l FROM mtr_location),
st AS (
    SELECT nullif(upper(regexp_replace(trim(status_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS s FROM mtr_status WHERE nullif(upper(regexp_replace(trim(status_type), '[\t\n\v\f\r ]+', ' ', 'g')), '') = 'INVENTORY'
    UNION SELECT nullif(upper(regexp_replace(trim(status_name), '[\t\n\v\f\r ]+', ' ', 'g')), '') FROM mtr_status WHERE nullif(upper(regexp_replace(trim(status_type), '[\t\n\v\f\r ]+', ' ', 'g')), '') = 'INVENTORY'
)
SELECT i.item_id,
    CASE WHEN i.item_model_code IS NOT NULL AND i.item_pairing_code IS NOT NULL AND i.repair_seq IS NOT NULL
         THEN nullif(upper(regexp_replace(trim(i.item_model_code || '-' || i.item_pairing_code || '-' || i.repair_seq), '[\t\n\v\f\r ]+', ' ', 'g')), '') END AS host_serial,
    nullif(upper(regexp_replace(trim(i.item_model_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') IN (SELECT m FROM models WHERE m IS NOT NULL) IS TRUE AS model_known,
    nullif(upper(regexp_replace(trim(i.location_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') IN (SELECT l FROM locs WHERE l IS NOT NULL) IS TRUE AS location_known,
    nullif(upper(regexp_replace(trim(i.status), '[\t\n\v\f\r ]+', ' ', 'g')), '') IN (SELECT s FROM st WHERE s IS NOT NULL) IS TRUE AS status_known,
    NOT (coalesce(i.received_date > CAST(i.created_on AS DATE), false)
         OR coalesce(i.created_on > i.updated_on, false)
         OR coalesce(i.supplier_warranty_end_date < i.received_date, false)) AS dates_ordered,
    (coalesce(CAST(i.received_date AS TIMESTAMP) > TIMESTAMP '2026-08-01 00:00:00', false)
     OR coalesce(CAST(i.supplier_warranty_end_date AS TIMESTAMP) > TIMESTAMP '2026-08-01 00:00:00', false)
     OR coalesce(i.created_on > TIMESTAMP '2026-08-01 00:00:00', false)
     OR coalesce(i.updated_on > TIMESTAMP '2026-08-01 00:00:00', false)) AS future_date
FROM inventory_item i
