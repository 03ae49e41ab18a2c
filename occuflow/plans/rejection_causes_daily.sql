-- Rejected frames per UTC day by their first failing cause.
SELECT CAST("timestamp" AS DATE) AS reading_date,
       CASE WHEN n = 0 THEN 'no_rooms_registered'
            WHEN joined_rows = 0 THEN 'no_rows'
            WHEN null_rows > 0 THEN 'null_rows'
            WHEN room_count < n THEN 'missing_rooms'
            WHEN room_count > n THEN 'extra_rooms'
            ELSE 'duplicate_rows' END AS cause,
       count(*) AS frames
FROM frame_quality_metrics
WHERE NOT accepted
GROUP BY ALL
