-- Gate counts of every site-minute frame, over the readings of feed_readings.sql
-- (that statement is inlined as the CTE named feed_readings).
WITH room_keys AS (
    SELECT site_id, "timestamp", room_id,
           count(*) FILTER (WHERE topic = 'carbonsense') AS c1,
           count(*) FILTER (WHERE topic = 'moisturemate') AS c2,
           count(*) FILTER (WHERE topic = 'luxmeter') AS c3,
           count(*) FILTER (WHERE topic = 'smart_thermo') AS c4,
           count(*) FILTER (WHERE topic = 'carbonsense' AND usable) AS u1,
           count(*) FILTER (WHERE topic = 'moisturemate' AND usable) AS u2,
           count(*) FILTER (WHERE topic = 'luxmeter' AND usable) AS u3,
           count(*) FILTER (WHERE topic = 'smart_thermo' AND usable) AS u4
    FROM feed_readings
    GROUP BY site_id, "timestamp", room_id
), frames AS (
    SELECT site_id, "timestamp",
           sum(c1 * c2 * c3 * c4) AS joined_rows,
           count(*) FILTER (WHERE c1 * c2 * c3 * c4 > 0) AS room_count,
           sum(c1 * c2 * c3 * c4 - u1 * u2 * u3 * u4) AS null_rows
    FROM room_keys
    GROUP BY site_id, "timestamp"
), sizes AS (
    SELECT site_id, count(DISTINCT room_id) AS n FROM rooms GROUP BY site_id
)
SELECT f.site_id, f."timestamp", CAST(coalesce(s.n, 0) AS INTEGER) AS n,
       CAST(f.joined_rows AS BIGINT) AS joined_rows, f.room_count,
       coalesce(s.n, 0) - f.room_count AS missing_rooms, CAST(f.null_rows AS BIGINT) AS null_rows,
       coalesce(s.n, 0) > 0 AND f.joined_rows = coalesce(s.n, 0) AND f.room_count = coalesce(s.n, 0)
           AND f.null_rows = 0 AS accepted
FROM frames f LEFT JOIN sizes s ON s.site_id = f.site_id
