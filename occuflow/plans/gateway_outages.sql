WITH seen AS (
  SELECT site_id, date_trunc('minute', "timestamp") AS minute, count(*) AS arrived, max(msg_ts) AS delivered_at,
         bool_or(msg_ts <= "timestamp" + INTERVAL 60 SECOND) AS online
  FROM feed_readings GROUP BY ALL
), every AS (
  SELECT site_id, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM seen GROUP BY site_id
), offline AS (
  SELECT site_id, minute, arrived, delivered_at,
         epoch(minute) // 60 - row_number() OVER (PARTITION BY site_id ORDER BY minute) AS run
  FROM every LEFT JOIN seen USING (site_id, minute) WHERE NOT coalesce(online, false)
)
SELECT site_id, min(minute) AS outage_start, max(minute) AS outage_end, count(*) AS minutes,
       count(*) FILTER (arrived IS NULL) AS lost_minutes, coalesce(sum(arrived), 0) AS late_readings, max(delivered_at) AS delivered_at
FROM offline GROUP BY site_id, run
