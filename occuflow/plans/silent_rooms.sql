-- Registered rooms of reporting sites whose newest usable reading is over 15 minutes old.
WITH site_last AS (
    SELECT site_id, max("timestamp") AS site_last FROM feed_readings GROUP BY site_id
), seen AS (
    SELECT site_id, room_id, greatest(co2_at, humidity_at, light_at, temperature_at) AS last_seen
    FROM room_latest_readings
), registered AS (
    SELECT DISTINCT site_id, room_id FROM rooms
)
SELECT r.site_id, r.room_id, s.last_seen, l.site_last,
       CAST(floor((epoch_us(l.site_last) - epoch_us(s.last_seen)) / 60000000) AS BIGINT) AS minutes_silent
FROM registered r
JOIN site_last l ON l.site_id = r.site_id
LEFT JOIN seen s ON s.site_id = r.site_id AND s.room_id = r.room_id
WHERE s.last_seen IS NULL OR s.last_seen < l.site_last - INTERVAL 15 MINUTE
