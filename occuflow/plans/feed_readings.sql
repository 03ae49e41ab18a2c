-- Readings of the four feeds, one row per reading: site_id, timestamp,
-- room_id, feed (topic), usable (no null or NaN measure), the measures of its
-- feed, the message's partition, offset and append time, and element_no. Bare NaN
-- numbers are rewritten to a marker string so the JSON parser accepts them.
WITH keyed AS (
    SELECT m.topic, m."partition", m."offset", m."timestamp" AS msg_ts, s.site_id,
           regexp_replace(decode(m.value), ':\s*NaN', ':"__nan__"', 'g') AS j
    FROM sensor_messages m
    JOIN sites s ON decode(m.key) = s.site_code
    WHERE m.value IS NOT NULL
), parsed AS (
    SELECT * FROM keyed WHERE json_valid(j)
), flat AS (
    -- carbonsense and moisturemate: the reading is the object itself.
    SELECT topic, "partition", "offset", msg_ts, site_id, 0 AS element_no, j AS o,
           json_extract_string(j, '$.room_id') AS room_id,
           json_type(j, '$.room_id') = 'VARCHAR' AS room_ok
    FROM parsed
    WHERE topic IN ('carbonsense', 'moisturemate') AND json_type(j) = 'OBJECT'
    UNION ALL
    -- luxmeter: the first key is the room, its value the reading.
    SELECT topic, "partition", "offset", msg_ts, site_id, 0 AS element_no,
           json_extract(j, '$.*')[1] AS o,
           json_keys(j)[1] AS room_id,
           TRUE AS room_ok
    FROM parsed
    WHERE topic = 'luxmeter' AND json_type(j) = 'OBJECT' AND len(json_keys(j)) > 0
), thermo_msgs AS (
    SELECT topic, "partition", "offset", msg_ts, site_id, j,
           json_array_length(j) AS array_size
    FROM parsed
    WHERE topic = 'smart_thermo' AND json_type(j) = 'ARRAY'
), thermo_elems AS (
    SELECT t.*, e.i - 1 AS element_no, json_extract(t.j, '$[' || (e.i - 1) || ']') AS o
    FROM thermo_msgs t, LATERAL (SELECT unnest(range(1, CAST(t.array_size AS BIGINT) + 1)) AS i) e
), thermo_checked AS (
    SELECT *,
           json_type(o) = 'OBJECT'
           AND json_type(o, '$.timestamp') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(o, '$.timestamp'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
           AND try_strptime(json_extract_string(o, '$.timestamp'), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
           AND json_type(o, '$.room_id') = 'VARCHAR'
           AND (json_type(o, '$.temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
                OR json_extract_string(o, '$.temperature') = '__nan__') AS elem_ok
    FROM thermo_elems
), thermo_valid AS (
    -- An array is valid when every element fits; kept when its first room is
    -- registered and it has one element per room of that room's controller.
    SELECT "partition", "offset", site_id, array_size
    FROM thermo_msgs t
    WHERE array_size = 0
       OR array_size = (SELECT count(*) FROM thermo_checked c
                        WHERE c."partition" = t."partition" AND c."offset" = t."offset" AND c.elem_ok)
), registry AS (
    SELECT DISTINCT site_id, room_id, controller FROM rooms
), controller_sizes AS (
    SELECT site_id, controller, count(DISTINCT room_id) AS n FROM registry GROUP BY site_id, controller
), thermo_kept AS (
    SELECT v."partition", v."offset"
    FROM thermo_valid v
    JOIN thermo_checked f ON f."partition" = v."partition" AND f."offset" = v."offset" AND f.element_no = 0
    JOIN registry r ON r.site_id = v.site_id AND r.room_id = json_extract_string(f.o, '$.room_id')
    JOIN controller_sizes c ON c.site_id = r.site_id AND c.controller = r.controller
    WHERE v.array_size = c.n
), measured AS (
    SELECT topic, "partition", "offset", msg_ts, site_id, element_no, room_id, o,
           room_ok AND json_type(o) = 'OBJECT'
           AND json_type(o, '$.timestamp') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(o, '$.timestamp'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
           AND try_strptime(json_extract_string(o, '$.timestamp'), '%Y-%m-%dT%H:%M:%S') IS NOT NULL AS ok
    FROM flat
    UNION ALL
    SELECT c.topic, c."partition", c."offset", c.msg_ts, c.site_id, c.element_no,
           json_extract_string(c.o, '$.room_id') AS room_id, c.o, TRUE AS ok
    FROM thermo_checked c JOIN thermo_kept k ON k."partition" = c."partition" AND k."offset" = c."offset"
), numbers AS (
    SELECT topic, "partition", "offset", msg_ts, site_id, element_no, room_id,
           strptime(json_extract_string(o, '$.timestamp'), '%Y-%m-%dT%H:%M:%S') AS "timestamp",
           o
    FROM measured
    WHERE ok
), vals AS (
    SELECT *,
           json_type(o, '$.co2') AS t_c, json_extract_string(o, '$.co2') AS s_c,
           json_type(o, '$.humidity') AS t_h, json_extract_string(o, '$.humidity') AS s_h,
           json_type(o, '$.humidity_ratio') AS t_r, json_extract_string(o, '$.humidity_ratio') AS s_r,
           json_type(o, '$.light_level') AS t_l, json_extract_string(o, '$.light_level') AS s_l,
           json_type(o, '$.temperature') AS t_t, json_extract_string(o, '$.temperature') AS s_t
    FROM numbers
), typed AS (
    -- A measure is a number, NaN or null; light may also be absent.
    SELECT *,
           CASE topic
               WHEN 'carbonsense' THEN (t_c IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL') OR s_c = '__nan__')
               WHEN 'moisturemate' THEN (t_h IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL') OR s_h = '__nan__')
                                    AND (t_r IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL') OR s_r = '__nan__')
               WHEN 'luxmeter' THEN (t_l IS NULL OR t_l IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL') OR s_l = '__nan__')
               ELSE TRUE
           END AS shape_ok,
           CASE topic
               WHEN 'carbonsense' THEN TRY_CAST(s_c AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(s_c AS DOUBLE))
               WHEN 'moisturemate' THEN TRY_CAST(s_h AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(s_h AS DOUBLE))
                                    AND TRY_CAST(s_r AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(s_r AS DOUBLE))
               WHEN 'luxmeter' THEN TRY_CAST(s_l AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(s_l AS DOUBLE))
               ELSE TRY_CAST(s_t AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(s_t AS DOUBLE))
           END AS usable
    FROM vals
)
SELECT topic, "partition", "offset", msg_ts, site_id, element_no, room_id, "timestamp", usable,
       CASE WHEN topic = 'carbonsense' THEN
           CASE WHEN s_c = '__nan__' THEN 'NaN'::DOUBLE ELSE TRY_CAST(s_c AS DOUBLE) END END AS co2,
       CASE WHEN topic = 'moisturemate' THEN
           CASE WHEN s_h = '__nan__' THEN 'NaN'::DOUBLE ELSE TRY_CAST(s_h AS DOUBLE) END END AS humidity,
       CASE WHEN topic = 'moisturemate' THEN
           CASE WHEN s_r = '__nan__' THEN 'NaN'::DOUBLE ELSE TRY_CAST(s_r AS DOUBLE) END END AS humidity_ratio,
       CASE WHEN topic = 'luxmeter' THEN
           CASE WHEN s_l = '__nan__' THEN 'NaN'::DOUBLE ELSE TRY_CAST(s_l AS DOUBLE) END END AS light_level,
       CASE WHEN topic = 'smart_thermo' THEN
           CASE WHEN s_t = '__nan__' THEN 'NaN'::DOUBLE ELSE TRY_CAST(s_t AS DOUBLE) END END AS temperature_f
FROM typed
WHERE shape_ok
