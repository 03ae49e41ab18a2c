-- Each site's distinct recorded minutes ranked newest first; the last 15 are kept.
SELECT site_id, "timestamp",
       CAST(row_number() OVER (PARTITION BY site_id ORDER BY "timestamp" DESC) AS INTEGER) AS recency_rank,
       row_number() OVER (PARTITION BY site_id ORDER BY "timestamp" DESC) <= 15 AS kept
FROM (SELECT DISTINCT site_id, "timestamp" FROM feed_readings)
