-- One thermostat message per landed file: its lines as a JSON array when on time, else null.
WITH files AS (
    SELECT path, any_value(body) AS body, any_value(landed_at) AS landed_at FROM thermo_files GROUP BY path
), named AS (
    SELECT path, body, landed_at, string_split(path, '/') AS seg,
           CASE WHEN regexp_full_match(regexp_extract(string_split(path, '/')[-1], '^(.*)\.csv$', 1), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                THEN try_strptime(regexp_extract(string_split(path, '/')[-1], '^(.*)\.csv$', 1), '%Y-%m-%dT%H:%M:%S') END AS file_minute
    FROM files
), lines AS (
    SELECT path, string_split(regexp_replace(body, '\r?\n$', ''), chr(10)) AS ls FROM files
), data_lines AS (
    SELECT path, string_split(ls[1], ',') AS header,
           unnest(ls[2:]) AS line, unnest(generate_series(1, len(ls) - 1)) AS line_no
    FROM lines
), elements AS (
    SELECT path,
           list(json_object('timestamp', f[list_position(header, 'timestamp')],
                            'room_id', f[list_position(header, 'room_id')],
                            'temperature', CASE WHEN trim(f[list_position(header, 'temperature')]) = '' THEN 'NaN'::DOUBLE
                                                ELSE TRY_CAST(f[list_position(header, 'temperature')] AS DOUBLE) END)
                ORDER BY line_no) AS elems
    FROM (SELECT *, string_split(line, ',') AS f FROM data_lines WHERE line <> '')
    GROUP BY path
)
SELECT n.path, n.seg[2] AS site_code, n.seg[3] AS controller, n.file_minute,
       coalesce(n.landed_at <= n.file_minute + INTERVAL 11 SECOND, FALSE) AS on_time,
       CASE WHEN coalesce(n.landed_at <= n.file_minute + INTERVAL 11 SECOND, FALSE)
            THEN coalesce('[' || array_to_string(e.elems, ',') || ']', '[]')
            ELSE 'null' END AS value
FROM named n
LEFT JOIN elements e ON e.path = n.path
