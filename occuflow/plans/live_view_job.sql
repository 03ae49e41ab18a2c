-- Each site's rows at its latest accepted frame, with an occupied flag.
SELECT p.*, coalesce(p.occupancy <> 0, FALSE) AS is_occupied
FROM occupancy_batch_job p
WHERE p."timestamp" = (SELECT max(q."timestamp") FROM occupancy_batch_job q WHERE q.site_id = p.site_id)
