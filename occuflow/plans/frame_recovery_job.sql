-- Rejected frames for which the topic log and other landings together have every
-- registered room's four feeds. A logged reading counts before a landed one, then
-- the one that arrived last, then the greater value.
WITH offered AS (
    SELECT site_id, "timestamp", room_id, topic, 1 AS priority, "offset" AS arrival,
           coalesce(co2, humidity, light_level, temperature_f) AS v, coalesce(humidity_ratio, 0) AS r
    FROM feed_readings
    WHERE usable
    UNION ALL
    SELECT s.site_id, t."timestamp", t.room_id, 'smart_thermo', 0, epoch_us(f.landed_at), t.temperature, 0
    FROM thermo_csv_scan t
    JOIN (SELECT DISTINCT path, landed_at FROM thermo_files) f ON f.path = t.path
    JOIN sites s ON s.site_code = t.site_code
    UNION ALL
    SELECT site_id, try_strptime(json_extract_string(m, '$.timestamp'), '%Y-%m-%dT%H:%M:%S'),
           json_extract_string(body, '$.room_id'), 'luxmeter', 0, epoch_us(polled_at),
           TRY_CAST(json_extract_string(m, '$.light_level') AS DOUBLE), 0
    FROM (
        SELECT site_id, polled_at, body, unnest(json_extract(body, '$.measurements[*]')) AS m
        FROM (SELECT site_id, polled_at, http_status, regexp_replace(body, ':\s*NaN', ':null', 'g') AS body FROM light_polls)
        WHERE http_status = 200 AND json_valid(body)
    )
    UNION ALL
    SELECT s.site_id, try_strptime(json_extract_string(p.value, '$.timestamp'), '%Y-%m-%dT%H:%M:%S'),
           json_extract_string(p.value, '$.room_id'), p.topic, 0, epoch_us(q.received_at),
           TRY_CAST(json_extract_string(p.value, CASE p.topic WHEN 'carbonsense' THEN '$.co2' ELSE '$.humidity' END) AS DOUBLE),
           CASE p.topic WHEN 'carbonsense' THEN 0 ELSE TRY_CAST(json_extract_string(p.value, '$.humidity_ratio') AS DOUBLE) END
    FROM push_ingest_job p
    JOIN push_requests q ON q.request_id = p.request_id
    JOIN sites s ON s.site_code = p."key"
    WHERE p.topic IN ('carbonsense', 'moisturemate')
), registry AS (
    SELECT DISTINCT site_id, room_id FROM rooms
), best AS (
    SELECT o.*
    FROM offered o
    JOIN registry USING (site_id, room_id)
    JOIN (SELECT site_id, "timestamp" FROM frame_quality_metrics WHERE NOT accepted) USING (site_id, "timestamp")
    WHERE v IS NOT NULL AND NOT isnan(v) AND r IS NOT NULL AND NOT isnan(r)
    QUALIFY row_number() OVER (PARTITION BY site_id, "timestamp", room_id, topic ORDER BY priority DESC, arrival DESC, v DESC, r DESC) = 1
), recovered AS (
    SELECT site_id, "timestamp", room_id,
           (max(v) FILTER (WHERE topic = 'smart_thermo') - 32) * (5::DOUBLE / 9) AS temperature,
           max(v) FILTER (WHERE topic = 'moisturemate') AS humidity,
           max(v) FILTER (WHERE topic = 'luxmeter') AS light_level,
           max(v) FILTER (WHERE topic = 'carbonsense') AS co2,
           max(r) FILTER (WHERE topic = 'moisturemate') AS humidity_ratio,
           count(*) AS feeds, CAST(count(*) FILTER (WHERE priority = 0) AS INTEGER) AS filled
    FROM best
    GROUP BY site_id, "timestamp", room_id
)
SELECT site_id, "timestamp", room_id, temperature, humidity, light_level, co2, humidity_ratio,
       CAST(light_level + co2 / 4 >= 400 AS INTEGER) AS occupancy, filled
FROM recovered
WHERE feeds = 4
QUALIFY count(*) OVER (PARTITION BY site_id, "timestamp") = (SELECT count(*) FROM registry g WHERE g.site_id = recovered.site_id)
