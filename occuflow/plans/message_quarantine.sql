-- Every message that yields no reading (well-formed thermostat arrays aside),
-- with its payload and the first failing reason.
WITH msgs AS (
    SELECT m.topic, m."partition", m."offset", decode(m.key) AS "key", decode(m.value) AS payload, s.site_id,
           regexp_replace(decode(m.value), ':\s*NaN', ':"__nan__"', 'g') AS j
    FROM sensor_messages m
    LEFT JOIN sites s ON decode(m.key) = s.site_code
), decoded AS (
    SELECT DISTINCT topic, "partition", "offset" FROM feed_readings
), thermo_shaped AS (
    SELECT topic, "partition", "offset"
    FROM msgs
    WHERE topic = 'smart_thermo' AND site_id IS NOT NULL AND json_valid(j) AND json_type(j) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(j, '$[*]'), lambda e:
              json_type(e) = 'OBJECT'
              AND json_type(e, '$.timestamp') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(e, '$.timestamp'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              AND try_strptime(json_extract_string(e, '$.timestamp'), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
              AND json_type(e, '$.room_id') = 'VARCHAR'
              AND (json_type(e, '$.temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
                   OR json_extract_string(e, '$.temperature') = '__nan__'))), TRUE)
)
SELECT m.topic, m."partition", m."offset", m."key", m.payload,
       CASE WHEN m.site_id IS NULL THEN 'unknown_key'
            WHEN m.payload IS NULL OR trim(m.payload) IN ('', 'null') THEN 'null_value'
            WHEN m.topic NOT IN ('carbonsense', 'moisturemate', 'luxmeter', 'smart_thermo') THEN 'bad_shape'
            WHEN NOT json_valid(m.j) THEN 'bad_json'
            ELSE 'bad_shape' END AS reason
FROM msgs m
WHERE NOT EXISTS (SELECT 1 FROM decoded d WHERE d.topic = m.topic AND d."partition" = m."partition" AND d."offset" = m."offset")
  AND NOT EXISTS (SELECT 1 FROM thermo_shaped t WHERE t.topic = m.topic AND t."partition" = m."partition" AND t."offset" = m."offset")
