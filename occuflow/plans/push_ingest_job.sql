-- One row per record of every accepted push request (content type, path and record shape checked).
WITH accepted AS (
    SELECT request_id, regexp_extract(path, '^/topics/([^/]+)$', 1) AS topic,
           json_extract(body, '$.records[*]') AS records
    FROM push_requests
    WHERE content_type = 'application/vnd.kafka.json.v2+json'
      AND regexp_full_match(path, '/topics/[^/]+')
      AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.records') = 'ARRAY'
      AND json_array_length(body, '$.records') > 0
      AND list_bool_and(list_transform(json_extract(body, '$.records[*]'), lambda r:
              json_type(r) = 'OBJECT' AND coalesce(json_type(r, '$.value'), 'NULL') = 'OBJECT'))
)
SELECT request_id, CAST(i - 1 AS INTEGER) AS record_no, topic,
       json_extract_string(records[i], '$.key') AS "key",
       CAST(json_extract(records[i], '$.value') AS VARCHAR) AS value
FROM accepted, LATERAL (SELECT unnest(range(1, len(records) + 1)) AS i)
