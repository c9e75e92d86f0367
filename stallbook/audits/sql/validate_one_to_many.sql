-- Uses: roster
SELECT shop_id, count(*) AS pair_count, count(DISTINCT shop_row) AS shop_rows,
       count(DISTINCT manager) AS manager_count
FROM (SELECT *, row_number() OVER () AS shop_row FROM shops) s
JOIN managers m ON s.am_id IS NOT DISTINCT FROM m.am_id
WHERE manager IN (SELECT manager FROM roster)
GROUP BY shop_id HAVING count(*) > 1
