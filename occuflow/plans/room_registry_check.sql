-- Rooms registered more than once, whether the copies disagree, and whether the site exists.
SELECT g.site_id,
       g.room_id,
       g.copies,
       g.variants > 1 AS conflicting,
       EXISTS (SELECT 1 FROM sites s WHERE s.site_id = g.site_id) AS site_known
FROM (
    SELECT site_id, room_id, count(*) AS copies,
           count(DISTINCT struct_pack(room_type := room_type, controller := controller, floor := floor,
                                      area_m2 := area_m2, registered_at := registered_at)) AS variants
    FROM rooms
    GROUP BY site_id, room_id
    HAVING count(*) > 1
) AS g
