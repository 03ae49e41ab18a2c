-- Hourly means of each room's climate over validated, scored rows.
SELECT site_id, room_id, date_trunc('hour', "timestamp") AS hour, count(*) AS readings,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, avg(co2) AS avg_co2,
       avg(light_level) AS avg_light_level, avg(occupancy) AS occupied_share
FROM occupancy_batch_job
GROUP BY ALL
