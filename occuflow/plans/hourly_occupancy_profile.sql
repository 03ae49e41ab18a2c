-- Share of occupied predictions by room type and UTC hour of day.
SELECT r.room_type, CAST(hour(p."timestamp") AS INTEGER) AS hour_of_day, count(*) AS scored,
       count(*) FILTER (WHERE p.occupancy = 1) AS occupied,
       count(*) FILTER (WHERE p.occupancy = 1) / count(*) AS share
FROM occupancy_batch_job p
JOIN (SELECT DISTINCT site_id, room_id, room_type FROM rooms) r ON r.site_id = p.site_id AND r.room_id = p.room_id
GROUP BY ALL
