-- The ten sites with the most rejected frames (ties by site id).
SELECT CAST(row_number() OVER (ORDER BY rejected DESC, site_id) AS INTEGER) AS rank,
       site_id, rejected, frames
FROM (
    SELECT site_id, count(*) FILTER (WHERE NOT accepted) AS rejected, count(*) AS frames
    FROM frame_quality_metrics
    GROUP BY site_id
)
QUALIFY rank <= 10
