-- Gate counts of each (site, batch) frame reached by all four feeds, joined within the batch.
WITH batched AS (
    SELECT f.*, b.batch_no
    FROM feed_readings f
    JOIN count_window b ON b.topic = f.topic AND b."partition" = f."partition" AND b."offset" = f."offset"
), reached AS (
    SELECT site_id, batch_no FROM count_window GROUP BY site_id, batch_no HAVING count(DISTINCT topic) = 4
), room_keys AS (
    SELECT r.site_id, r.batch_no, r."timestamp", r.room_id,
           count(*) FILTER (WHERE topic = 'carbonsense') * count(*) FILTER (WHERE topic = 'moisturemate')
             * count(*) FILTER (WHERE topic = 'luxmeter') * count(*) FILTER (WHERE topic = 'smart_thermo') AS j,
           count(*) FILTER (WHERE topic = 'carbonsense' AND usable) * count(*) FILTER (WHERE topic = 'moisturemate' AND usable)
             * count(*) FILTER (WHERE topic = 'luxmeter' AND usable) * count(*) FILTER (WHERE topic = 'smart_thermo' AND usable) AS u
    FROM batched r
    JOIN reached USING (site_id, batch_no)
    GROUP BY ALL
), batches AS (
    SELECT site_id, batch_no, sum(j) AS joined_rows,
           count(DISTINCT "timestamp") FILTER (WHERE j > 0) AS timestamp_count,
           count(DISTINCT room_id) FILTER (WHERE j > 0) AS room_count,
           sum(j - u) AS null_rows
    FROM room_keys
    GROUP BY ALL
), sizes AS (
    SELECT site_id, count(DISTINCT room_id) AS n FROM rooms GROUP BY site_id
)
SELECT r.site_id, r.batch_no,
       CAST(coalesce(b.joined_rows, 0) AS BIGINT) AS joined_rows,
       coalesce(b.timestamp_count, 0) AS timestamp_count,
       coalesce(b.room_count, 0) AS room_count,
       CAST(coalesce(b.null_rows, 0) AS BIGINT) AS null_rows,
       coalesce(b.timestamp_count, 0) = 1 AND coalesce(b.room_count, 0) = coalesce(s.n, 0)
           AND coalesce(b.joined_rows, 0) = coalesce(s.n, 0) AND coalesce(b.null_rows, 0) = 0 AS accepted
FROM reached r
LEFT JOIN batches b USING (site_id, batch_no)
LEFT JOIN sizes s ON s.site_id = r.site_id
