-- Every clean location code and name mapped to its canonical location.
WITH m AS (
    SELECT DISTINCT nullif(upper(regexp_replace(trim(location_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS c, nullif(upper(regexp_replace(trim(location_name), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS n FROM mtr_location
), k AS (
    SELECT c AS lookup_key, c, n FROM m
    UNION ALL
    SELECT n AS lookup_key, c, n FROM m
)
SELECT lookup_key, min(c) AS canonical_code, min(n) AS canonical_name,
       CAST(count(DISTINCT c) AS INTEGER) AS target_count, count(DISTINCT c) > 1 AS ambiguous
FROM k WHERE lookup_key IS NOT NULL GROUP BY lookup_key
