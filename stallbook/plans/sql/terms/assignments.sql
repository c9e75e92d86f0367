-- Uses: roster
SELECT s.*, m.manager
FROM shops s
JOIN managers m ON s.am_id IS NOT DISTINCT FROM m.am_id
WHERE m.manager IN (SELECT manager FROM roster)
