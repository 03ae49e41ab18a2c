-- Arrival-order batches per (topic, site): full batches of n messages (1 for thermostats).
WITH msgs AS (
    SELECT DISTINCT topic, site_id, "partition", "offset" FROM feed_readings
), sized AS (
    SELECT m.*, CASE WHEN m.topic = 'smart_thermo' THEN 1 ELSE coalesce(s.n, 0) END AS size
    FROM msgs m
    LEFT JOIN (SELECT site_id, count(DISTINCT room_id) AS n FROM rooms GROUP BY site_id) s ON s.site_id = m.site_id
), positioned AS (
    SELECT *, row_number() OVER (PARTITION BY topic, site_id ORDER BY "offset", "partition") - 1 AS pos,
           count(*) OVER (PARTITION BY topic, site_id) AS total
    FROM sized
    WHERE size > 0
)
SELECT topic, site_id, "partition", "offset", CAST(pos // size AS BIGINT) AS batch_no
FROM positioned
WHERE pos // size < total // size
