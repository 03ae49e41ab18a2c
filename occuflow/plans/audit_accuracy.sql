-- Predicted occupancy against recorded audits, per audit method.
SELECT a.method, count(*) AS audits,
       count(*) FILTER (WHERE p.occupancy IS NULL) AS unmatched,
       count(*) FILTER (WHERE p.occupancy = 1 AND a.occupied = 1) AS tp,
       count(*) FILTER (WHERE p.occupancy = 1 AND a.occupied = 0) AS fp,
       count(*) FILTER (WHERE p.occupancy = 0 AND a.occupied = 0) AS tn,
       count(*) FILTER (WHERE p.occupancy = 0 AND a.occupied = 1) AS fn
FROM occupancy_audits a
LEFT JOIN occupancy_batch_job p
       ON p.site_id = a.site_id AND p.room_id = a.room_id AND p."timestamp" = date_trunc('minute', a.observed_at)
WHERE a.occupied IS NOT NULL
GROUP BY a.method
