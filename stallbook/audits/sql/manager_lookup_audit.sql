-- Uses: roster
SELECT DISTINCT m.am_id, m.manager,
       CASE WHEN m.manager = r.manager THEN 'repeated_id' ELSE 'near_miss' END AS problem,
       (SELECT count(*) FROM shops s WHERE s.am_id IS NOT DISTINCT FROM m.am_id) AS shop_rows
FROM managers m
JOIN roster r ON lower(strip_accents(trim(m.manager))) = lower(strip_accents(r.manager))
WHERE m.manager <> r.manager
   OR (SELECT count(*) FROM managers o JOIN roster USING (manager)
       WHERE o.am_id IS NOT DISTINCT FROM m.am_id) > 1
