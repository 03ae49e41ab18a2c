-- Share of expected room readings that arrived usable, per site, feed and hour.
WITH minutes AS (
    SELECT site_id, date_trunc('hour', "timestamp") AS hour, count(DISTINCT "timestamp") AS frame_minutes
    FROM feed_readings
    GROUP BY ALL
), sizes AS (
    SELECT site_id, count(DISTINCT room_id) AS n FROM rooms GROUP BY site_id
), feeds AS (
    SELECT * FROM (VALUES ('carbonsense', 'co2'), ('moisturemate', 'humidity'),
                          ('luxmeter', 'light'), ('smart_thermo', 'temperature')) AS f(topic, feed)
), received AS (
    SELECT r.site_id, f.feed, date_trunc('hour', r."timestamp") AS hour,
           count(DISTINCT (r."timestamp", r.room_id)) AS received
    FROM feed_readings r
    JOIN feeds f ON f.topic = r.topic
    WHERE EXISTS (SELECT 1 FROM rooms g WHERE g.site_id = r.site_id AND g.room_id = r.room_id)
    GROUP BY ALL
)
SELECT m.site_id, f.feed, m.hour,
       CAST(coalesce(s.n, 0) * m.frame_minutes AS BIGINT) AS expected,
       coalesce(x.received, 0) AS received,
       CASE WHEN coalesce(s.n, 0) * m.frame_minutes > 0
            THEN coalesce(x.received, 0) / (coalesce(s.n, 0) * m.frame_minutes) END AS completeness
FROM minutes m
CROSS JOIN feeds f
LEFT JOIN sizes s ON s.site_id = m.site_id
LEFT JOIN received x ON x.site_id = m.site_id AND x.feed = f.feed AND x.hour = m.hour
