-- Scored and occupied minutes per room and UTC day.
SELECT site_id, room_id, CAST("timestamp" AS DATE) AS reading_date,
       count(*) AS scored_minutes, count(*) FILTER (WHERE occupancy = 1) AS occupied_minutes
FROM occupancy_batch_job
GROUP BY ALL
