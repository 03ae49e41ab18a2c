-- Per registered room, the newest usable value of each measure group (ties to the greatest offset).
WITH registered AS (
    SELECT r.* FROM feed_readings r
    WHERE EXISTS (SELECT 1 FROM rooms g WHERE g.site_id = r.site_id AND g.room_id = r.room_id)
      AND r.usable
), newest AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, room_id, topic ORDER BY "timestamp" DESC, "offset" DESC) AS rn
    FROM registered
)
SELECT site_id, room_id,
       max(co2) FILTER (WHERE topic = 'carbonsense') AS co2,
       max("timestamp") FILTER (WHERE topic = 'carbonsense') AS co2_at,
       max(humidity) FILTER (WHERE topic = 'moisturemate') AS humidity,
       max(humidity_ratio) FILTER (WHERE topic = 'moisturemate') AS humidity_ratio,
       max("timestamp") FILTER (WHERE topic = 'moisturemate') AS humidity_at,
       max(light_level) FILTER (WHERE topic = 'luxmeter') AS light_level,
       max("timestamp") FILTER (WHERE topic = 'luxmeter') AS light_at,
       max((temperature_f - 32) * (5::DOUBLE / 9)) FILTER (WHERE topic = 'smart_thermo') AS temperature,
       max("timestamp") FILTER (WHERE topic = 'smart_thermo') AS temperature_at
FROM newest
WHERE rn = 1
GROUP BY site_id, room_id
