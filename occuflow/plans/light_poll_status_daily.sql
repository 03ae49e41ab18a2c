-- Light polls per site, UTC day and outcome (timeout, unparseable, error, empty, stale, fresh).
WITH parsed AS (
    SELECT p.*, regexp_replace(body, ':\s*NaN', ':"__nan__"', 'g') AS j FROM light_polls p
), classified AS (
    SELECT site_id, CAST(polled_at AS DATE) AS poll_date,
           CASE WHEN http_status IS NULL OR body IS NULL THEN 'timeout'
                WHEN NOT json_valid(j) THEN 'unparseable'
                WHEN http_status <> 200 OR json_exists(j, '$.error') THEN 'error'
                WHEN coalesce(json_array_length(j, '$.measurements'), 0) = 0 THEN 'empty'
                WHEN try_strptime(json_extract_string(j, '$.measurements[#-1].timestamp'), '%Y-%m-%dT%H:%M:%S')
                     IS DISTINCT FROM date_trunc('minute', polled_at)::TIMESTAMP
                     OR NOT regexp_full_match(coalesce(json_extract_string(j, '$.measurements[#-1].timestamp'), ''),
                                              '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN 'stale'
                ELSE 'fresh' END AS status
    FROM parsed
)
SELECT site_id, poll_date, status, count(*) AS polls
FROM classified
GROUP BY ALL
