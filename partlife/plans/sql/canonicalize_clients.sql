-- Every journey row's client resolved to a master client: exact key, ambiguous key, active alias,
-- accepted similarity match, similarity candidate for review, or unmatched.
WITH abbr AS (
    SELECT k, min(v) AS v FROM (
        SELECT trim(regexp_replace(regexp_replace(upper(source_value), '[^A-Z0-9]+', ' ', 'g'), '[\t\n\v\f\r ]+', ' ', 'g')) AS k,
               trim(regexp_replace(regexp_replace(upper(canonical_value), '[^A-Z0-9]+', ' ', 'g'), '[\t\n\v\f\r ]+', ' ', 'g')) AS v
        FROM text_mapping WHERE is_active AND mapping_table = 'ABBREVIATION')
    WHERE k <> '' AND v <> '' GROUP BY k
), master AS (
    SELECT DISTINCT nullif(upper(regexp_replace(trim(client_code), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS c,
           nullif(upper(regexp_replace(trim(client_name), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS n
    FROM mtr_client
), lookup AS (
    SELECT lookup_key, min(c) AS code, min(n) AS name, count(DISTINCT c) > 1 AS ambiguous
    FROM (SELECT c AS lookup_key, c, n FROM master UNION ALL SELECT n AS lookup_key, c, n FROM master)
    WHERE lookup_key IS NOT NULL GROUP BY lookup_key
), alias AS (
    SELECT nullif(upper(regexp_replace(trim(t.source_value), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS s,
           min(l.code) AS code, min(l.name) AS name
    FROM text_mapping t
    LEFT JOIN lookup l ON l.lookup_key = nullif(upper(regexp_replace(trim(t.canonical_value), '[\t\n\v\f\r ]+', ' ', 'g')), '')
    WHERE t.is_active AND t.mapping_table = 'CLIENT_ALIAS'
    GROUP BY 1
), journey AS (
    SELECT journey_id, nullif(upper(regexp_replace(trim(client), '[\t\n\v\f\r ]+', ' ', 'g')), '') AS v FROM item_journey
), unmatched AS (
    SELECT DISTINCT v AS source_value FROM journey
    WHERE v IS NOT NULL AND v NOT IN (SELECT lookup_key FROM lookup) AND v NOT IN (SELECT s FROM alias WHERE s IS NOT NULL)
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
), fuzzy AS (
    SELECT vk.source_value, b.name AS candidate,
           coalesce(b.s4, 0) AS s4,
           CASE WHEN b.name IS NULL THEN 0 ELSE b.s4 - coalesce(s.s4, 0) END AS m4
    FROM vk
    LEFT JOIN ranked b ON b.source_value = vk.source_value AND b.r = 1
    LEFT JOIN ranked s ON s.source_value = vk.source_value AND s.r = 2
), resolved AS (
    SELECT j.journey_id, j.v, l.code AS l_code, l.name AS l_name, a.code AS a_code, a.name AS a_name,
           fl.code AS f_code, fl.name AS f_name, f.s4, f.m4,
           CASE WHEN j.v IS NULL THEN 'MISSING'
                WHEN l.lookup_key IS NOT NULL AND NOT l.ambiguous THEN 'EXACT'
                WHEN l.lookup_key IS NOT NULL THEN 'AMBIGUOUS_EXACT'
                WHEN a.s IS NOT NULL THEN 'VERIFIED_CONTEXT_ALIAS'
                WHEN f.candidate IS NOT NULL AND f.s4 >= 9000 AND f.m4 >= 800 THEN 'FUZZY_AUTO_ACCEPTED'
                WHEN f.candidate IS NOT NULL THEN 'FUZZY_REVIEW'
                ELSE 'UNMATCHED' END AS method
    FROM journey j
    LEFT JOIN lookup l ON l.lookup_key = j.v
    LEFT JOIN alias a ON a.s = j.v
    LEFT JOIN fuzzy f ON f.source_value = j.v
    LEFT JOIN lookup fl ON fl.lookup_key = f.candidate
)
SELECT journey_id, v AS client_clean,
       CASE method WHEN 'EXACT' THEN l_code WHEN 'VERIFIED_CONTEXT_ALIAS' THEN a_code WHEN 'FUZZY_AUTO_ACCEPTED' THEN f_code END AS client_code,
       CASE method WHEN 'EXACT' THEN l_name WHEN 'VERIFIED_CONTEXT_ALIAS' THEN a_name WHEN 'FUZZY_AUTO_ACCEPTED' THEN f_name END AS client_name,
       method,
       CASE WHEN method IN ('FUZZY_AUTO_ACCEPTED', 'FUZZY_REVIEW') THEN CAST(CAST(s4 AS DECIMAL(9, 0)) * 0.0001 AS DECIMAL(5, 4)) END AS score,
       CASE WHEN method IN ('FUZZY_AUTO_ACCEPTED', 'FUZZY_REVIEW') THEN CAST(CAST(m4 AS DECIMAL(9, 0)) * 0.0001 AS DECIMAL(5, 4)) END AS margin
FROM resolved
