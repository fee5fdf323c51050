-- Best similar master location name for each place spelling with no exact key and no active alias.
-- Similarity is round(1 - edit distance / longer key length, 4), kept as an integer in units of 0.0001.
WITH abbr AS (
    SELECT k, min(v) AS v FROM (
        SELECT trim(regexp_replace(regexp_replace(upper(source_value), '[^A-Z0-9]+', ' ', 'g'), '[\t\n\v\f\r ]+', ' ', 'g')) AS k,
               trim(regexp_replace(regexp_replace(upper(canonical_value), '[^A-Z0-9]+', ' ', 'g'), '[\t\n\v\f\r ]+', ' ', 'g')) AS v
        FROM text_mapping WHERE is_active AND mapping_table = 'ABBREVIATION')
    WHERE k <> '' AND v <> '' GROUP BY k
), master AS (
    SELECT nullif(upper(regexp_replace(trim(location_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS c,
           nullif(upper(regexp_replace(trim(location_name), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS n
    FROM mtr_location
), known AS (
    SELECT c AS v FROM master WHERE c IS NOT NULL
    UNION
    SELECT n FROM master WHERE n IS NOT NULL
    UNION
    SELECT nullif(upper(regexp_replace(trim(source_value), '[\t\n\v\f\r ]+', ' ', 'g')), '')
    FROM text_mapping WHERE is_active AND mapping_table = 'LOCATION_ALIAS'
), vals AS (
    SELECT DISTINCT nullif(upper(regexp_replace(trim(place), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS source_value FROM item_journey
), unmatched AS (
    SELECT source_value FROM vals
    WHERE source_value IS NOT NULL AND source_value NOT IN (SELECT v FROM known WHERE v IS NOT NULL)
), names AS (
    SELECT DISTINCT n AS name FROM master WHERE n IS NOT NULL
), texts AS (
    SELECT t, trim(regexp_replace(regexp_replace(upper(t), '[^A-Z0-9]+', ' ', 'g'), '[\t\n\v\f\r ]+', ' ', 'g')) AS b
    FROM (SELECT source_value AS t FROM unmatched UNION SELECT name FROM names)
), tokens AS (
    SELECT t, unnest(string_split(b, ' ')) AS tok, unnest(range(1, len(string_split(b, ' ')) + 1)) AS i FROM texts
), keyed AS (
    SELECT tokens.t,
           nullif(trim(regexp_replace(string_agg(coalesce(abbr.v, tokens.tok), ' ' ORDER BY tokens.i), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS k
    FROM tokens LEFT JOIN abbr ON abbr.k = tokens.tok GROUP BY tokens.t
), vk AS (
    SELECT u.source_value, keyed.k AS vk FROM unmatched u LEFT JOIN keyed ON keyed.t = u.source_value
), nk AS (
    SELECT names.name, keyed.k AS nk FROM names JOIN keyed ON keyed.t = names.name WHERE keyed.k IS NOT NULL
), scored AS (
    SELECT vk.source_value, nk.name,
           (20000 * (greatest(length(vk.vk), length(nk.nk)) - levenshtein(vk.vk, nk.nk)) + greatest(length(vk.vk), length(nk.nk)))
               // (2 * greatest(length(vk.vk), length(nk.nk))) AS s4
    FROM vk JOIN nk ON vk.vk IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_value ORDER BY s4 DESC, name) AS r FROM scored
)
SELECT vk.source_value,
       b.name AS candidate_name,
       CAST(CAST(coalesce(b.s4, 0) AS DECIMAL(9, 0)) * 0.0001 AS DECIMAL(5, 4)) AS score,
       CAST(CAST(CASE WHEN b.name IS NULL THEN 0 ELSE b.s4 - coalesce(s.s4, 0) END AS DECIMAL(9, 0)) * 0.0001 AS DECIMAL(5, 4)) AS margin,
       coalesce(b.name IS NOT NULL AND b.s4 >= 9000 AND b.s4 - coalesce(s.s4, 0) >= 800, false) AS accepted
FROM vk
LEFT JOIN ranked b ON b.source_value = vk.source_value AND b.r = 1
LEFT JOIN ranked s ON s.source_value = vk.source_value AND s.r = 2
