-- Each registered room's 15 most recent light points (highest offset per timestamp), oldest first.
WITH points AS (
    SELECT site_id, room_id, "timestamp", arg_max(light_level, "offset") AS light_level
    FROM feed_readings r
    WHERE topic = 'luxmeter'
      AND EXISTS (SELECT 1 FROM rooms g WHERE g.site_id = r.site_id AND g.room_id = r.room_id)
    GROUP BY ALL
), newest AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, room_id ORDER BY "timestamp" DESC) AS rn FROM points
)
SELECT site_id, room_id,
       list({'timestamp': "timestamp", 'light_level': light_level} ORDER BY "timestamp") AS measurements
FROM newest
WHERE rn <= 15
GROUP BY site_id, room_id
