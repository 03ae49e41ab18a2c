-- Scored and occupied rows by site kind and room type, with kind subtotals and a total.
WITH typed AS (
    SELECT p.occupancy, s.kind, r.room_type
    FROM occupancy_batch_job p
    JOIN sites s ON s.site_id = p.site_id
    JOIN (SELECT DISTINCT site_id, room_id, room_type FROM rooms) r ON r.site_id = p.site_id AND r.room_id = p.room_id
)
SELECT CAST(CASE grouping(kind, room_type) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       kind, room_type, count(*) AS scored, count(*) FILTER (WHERE occupancy = 1) AS occupied
FROM typed
GROUP BY ROLLUP (kind, room_type)
