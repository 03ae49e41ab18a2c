-- Controller-minutes reported by the other feeds whose thermostat file was absent or late.
WITH minutes AS (
    SELECT DISTINCT site_id, "timestamp" FROM feed_readings WHERE topic <> 'smart_thermo'
), pairs AS (
    SELECT m.site_id, m."timestamp", c.controller, s.site_code
    FROM minutes m
    JOIN (SELECT DISTINCT site_id, controller FROM rooms) c ON c.site_id = m.site_id
    JOIN sites s ON s.site_id = m.site_id
), files AS (
    SELECT string_split(path, '/')[2] AS site_code, string_split(path, '/')[3] AS controller,
           try_strptime(regexp_extract(string_split(path, '/')[-1], '^(.*)\.csv$', 1), '%Y-%m-%dT%H:%M:%S') AS file_minute,
           landed_at
    FROM (SELECT path, any_value(landed_at) AS landed_at FROM thermo_files GROUP BY path)
), on_time AS (
    SELECT site_code, controller, file_minute, bool_or(landed_at <= file_minute + INTERVAL 11 SECOND) AS any_on_time
    FROM files
    GROUP BY ALL
)
SELECT p.site_id, p.controller, p."timestamp",
       CASE WHEN o.any_on_time IS NULL THEN 'absent' ELSE 'late' END AS reason
FROM pairs p
LEFT JOIN on_time o ON o.site_code = p.site_code AND o.controller = p.controller AND o.file_minute = p."timestamp"
WHERE o.any_on_time IS NULL OR NOT o.any_on_time
