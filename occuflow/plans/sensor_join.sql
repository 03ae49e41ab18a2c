-- Inner equi-join of the four feeds on (site_id, timestamp, room_id), temperature in Celsius.
SELECT c.site_id, c."timestamp", c.room_id,
       (t.temperature_f - 32) * (5::DOUBLE / 9) AS temperature,
       h.humidity, l.light_level, c.co2, h.humidity_ratio
FROM feed_readings c
JOIN feed_readings h ON h.topic = 'moisturemate' AND h.site_id = c.site_id AND h."timestamp" = c."timestamp" AND h.room_id = c.room_id
JOIN feed_readings l ON l.topic = 'luxmeter' AND l.site_id = c.site_id AND l."timestamp" = c."timestamp" AND l.room_id = c.room_id
JOIN feed_readings t ON t.topic = 'smart_thermo' AND t.site_id = c.site_id AND t."timestamp" = c."timestamp" AND t.room_id = c.room_id
WHERE c.topic = 'carbonsense'
