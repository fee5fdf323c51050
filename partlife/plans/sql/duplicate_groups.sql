-- Groups of two or more journey rows equal on the fourteen business columns (NULLs equal), with their
-- sorted journey ids (NULLs first).  The JSON group key is left out: its timestamp text is Spark's format.
SELECT count(*) AS row_count, list_sort(list(journey_id), 'ASC', 'NULLS FIRST') AS journey_ids
FROM item_journey
GROUP BY item_category, item_type, item_model_code, item_pairing_code, host_serial_code, client, wo_type,
         wo_code, place, activity, status, done_by, remark, created_on
HAVING count(*) >= 2
