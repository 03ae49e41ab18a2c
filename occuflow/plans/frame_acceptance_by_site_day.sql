-- Frames, accepted and rejected per site and UTC day.
SELECT site_id, CAST("timestamp" AS DATE) AS reading_date,
       count(*) AS frames,
       count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE NOT accepted) AS rejected
FROM frame_quality_metrics
GROUP BY site_id, CAST("timestamp" AS DATE)
