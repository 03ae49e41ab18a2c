-- One JSON array message per accepted frame, elements ordered by room id.
SELECT site_id, "timestamp", CAST(count(*) AS INTEGER) AS n_rows,
       '[' || string_agg(
           json_object('timestamp', strftime("timestamp", '%Y-%m-%dT%H:%M:%S'), 'room_id', room_id,
                       'temperature', temperature, 'humidity', humidity, 'light_level', light_level,
                       'co2', co2, 'humidity_ratio', humidity_ratio)::VARCHAR, ',' ORDER BY room_id) || ']' AS value
FROM occupancy_batch_job
GROUP BY site_id, "timestamp"
