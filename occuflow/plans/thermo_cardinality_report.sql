-- Well-formed thermostat arrays with a registered first room whose size differs
-- from the number of rooms of that room's controller.
WITH msgs AS (
    SELECT m."partition", m."offset", s.site_id,
           regexp_replace(decode(m.value), ':\s*NaN', ':"__nan__"', 'g') AS j
    FROM sensor_messages m
    JOIN sites s ON decode(m.key) = s.site_code
    WHERE m.topic = 'smart_thermo' AND m.value IS NOT NULL
), shaped AS (
    SELECT "partition", "offset", site_id, json_array_length(j) AS array_size,
           json_extract_string(j, '$[0].room_id') AS first_room
    FROM msgs
    WHERE json_valid(j) AND json_type(j) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(j, '$[*]'), lambda e:
              json_type(e) = 'OBJECT'
              AND json_type(e, '$.timestamp') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(e, '$.timestamp'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              AND try_strptime(json_extract_string(e, '$.timestamp'), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
              AND json_type(e, '$.room_id') = 'VARCHAR'
              AND (json_type(e, '$.temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
                   OR json_extract_string(e, '$.temperature') = '__nan__'))), TRUE)
), registry AS (
    SELECT DISTINCT site_id, room_id, controller FROM rooms
), sizes AS (
    SELECT site_id, controller, count(DISTINCT room_id) AS n FROM registry GROUP BY ALL
)
SELECT a.site_id, r.controller, CAST(a.array_size AS INTEGER) AS array_size, CAST(z.n AS INTEGER) AS n,
       count(*) AS messages, min(a."offset") AS first_offset
FROM shaped a
JOIN registry r ON r.site_id = a.site_id AND r.room_id = a.first_room
JOIN sizes z ON z.site_id = r.site_id AND z.controller = r.controller
WHERE a.array_size <> z.n
GROUP BY a.site_id, r.controller, a.array_size, z.n
