-- MTBF records in hours with validity and master checks.
WITH mk AS (
    SELECT k, count(DISTINCT model) AS models FROM (
        SELECT nullif(upper(regexp_replace(trim(item_model_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS k, nullif(upper(regexp_replace(trim(item_model_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS model FROM mtr_item
        UNION ALL
        SELECT nullif(upper(regexp_replace(trim(item_model_name), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS k, nullif(upper(regexp_replace(trim(item_model_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS model FROM mtr_item
    ) WHERE k IS NOT NULL AND model IS NOT NULL GROUP BY k
),
cl AS (SELECT DISTINCT nullif(upper(regexp_replace(trim(client_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS c FROM mtr_client),
lo AS (SELECT DISTINCT nullif(upper(regexp_replace(trim(location_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS l FROM mtr_location)
SELECT r.mtbf_id, CAST(r.time_operation AS DOUBLE) / 60.0 AS operation_hours,
    coalesce(r.time_operation >= 0, false) AS time_valid,
    coalesce(r.is_repair IN (0, 1) AND r.is_active IN (0, 1), false) AS flags_valid,
    CASE WHEN mk.models = 1 THEN 'EXACT' WHEN mk.models > 1 THEN 'AMBIGUOUS' ELSE 'UNMATCHED' END AS model_match,
    nullif(upper(regexp_replace(trim(r.client_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') IN (SELECT c FROM cl WHERE c IS NOT NULL) IS TRUE AS client_known,
    nullif(upper(regexp_replace(trim(r.location_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') IN (SELECT l FROM lo WHERE l IS NOT NULL) IS TRUE AS location_known
FROM mtbf_record r LEFT JOIN mk ON mk.k = nullif(upper(regexp_replace(trim(r.item_model), '[\t\n\v\f\r ]+', ' ', 'g')), '')
