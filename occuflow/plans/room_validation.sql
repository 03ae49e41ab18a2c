-- Feed room names not registered for their site, with the error text.
SELECT r.site_id, r.room_id, count(*) AS readings, 'Room ' || r.room_id || ' not exists!' AS message
FROM feed_readings r
WHERE NOT EXISTS (SELECT 1 FROM rooms g WHERE g.site_id = r.site_id AND g.room_id = r.room_id)
GROUP BY r.site_id, r.room_id
