-- Raw place and client spellings sharing a candidate key (underscores count as spaces).
WITH parts AS (
    SELECT 'place' AS column_name, place AS raw_value FROM item_journey WHERE place IS NOT NULL
    UNION ALL
    SELECT 'client' AS column_name, client AS raw_value FROM item_journey WHERE client IS NOT NULL
), c AS (
    SELECT column_name, raw_value, count(*) AS row_count, nullif(upper(regexp_replace(trim(replace(raw_value, '_', ' ')), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS candidate_key
    FROM parts GROUP BY column_name, raw_value
)
SELECT column_name, candidate_key, raw_value, row_count FROM (
    SELECT *, count(*) OVER (PARTITION BY column_name, candidate_key) AS spellings
    FROM c WHERE candidate_key IS NOT NULL) WHERE spellings > 1
