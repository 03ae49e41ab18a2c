-- Arrival lag of usable messages behind their reading minute, per topic and site.
WITH msgs AS (
    SELECT topic, site_id, (epoch_us(msg_ts) - epoch_us("timestamp")) / 1000000.0 AS lag
    FROM feed_readings
    WHERE element_no = 0
)
SELECT topic, site_id, count(*) AS messages, avg(lag) AS avg_lag, max(lag) AS max_lag,
       count(*) FILTER (WHERE lag > 60) AS late
FROM msgs
GROUP BY topic, site_id
