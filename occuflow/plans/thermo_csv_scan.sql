-- Typed rows of the landed thermostat files, one per data line (distinct paths only).
WITH files AS (
    SELECT path, any_value(body) AS body FROM thermo_files GROUP BY path
), lines AS (
    SELECT path, string_split(regexp_replace(body, '\r?\n$', ''), chr(10)) AS ls FROM files
), data_lines AS (
    SELECT path, string_split(ls[1], ',') AS header,
           unnest(ls[2:]) AS line, unnest(generate_series(1, len(ls) - 1)) AS line_no
    FROM lines
), fields AS (
    SELECT path, line_no, string_split(path, '/') AS seg, string_split(line, ',') AS f,
           list_position(header, 'timestamp') AS p_ts, list_position(header, 'room_id') AS p_room,
           list_position(header, 'temperature') AS p_temp
    FROM data_lines
    WHERE line <> ''
)
SELECT path, seg[2] AS site_code, seg[3] AS controller,
       CASE WHEN regexp_full_match(regexp_extract(seg[-1], '^(.*)\.csv$', 1), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
            THEN try_strptime(regexp_extract(seg[-1], '^(.*)\.csv$', 1), '%Y-%m-%dT%H:%M:%S') END AS file_minute,
       CAST(line_no AS INTEGER) AS line_no,
       CASE WHEN regexp_full_match(f[p_ts], '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
            THEN try_strptime(f[p_ts], '%Y-%m-%dT%H:%M:%S') END AS "timestamp",
       f[p_room] AS room_id,
       CASE WHEN trim(f[p_temp]) <> '' THEN TRY_CAST(f[p_temp] AS DOUBLE) END AS temperature
FROM fields
