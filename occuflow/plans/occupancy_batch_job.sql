-- Joined rows of accepted frames, scored by the stand-in rule.
SELECT j.*, CAST(CASE WHEN j.light_level + j.co2 / 4 >= 400 THEN 1 ELSE 0 END AS INTEGER) AS occupancy
FROM sensor_join j
JOIN frame_quality_metrics f ON f.site_id = j.site_id AND f."timestamp" = j."timestamp"
WHERE f.accepted
