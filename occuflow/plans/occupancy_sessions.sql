-- Maximal runs of consecutive occupied minutes per room.
SELECT site_id, room_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS minutes
FROM (
    SELECT site_id, room_id, "timestamp",
           epoch("timestamp") // 60 - row_number() OVER (PARTITION BY site_id, room_id ORDER BY "timestamp") AS island
    FROM occupancy_batch_job
    WHERE occupancy = 1
)
GROUP BY site_id, room_id, island
