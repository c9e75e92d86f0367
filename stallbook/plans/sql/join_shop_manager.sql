SELECT s.*, m.manager, m.lookup_rows
FROM shops s
LEFT JOIN (SELECT am_id, manager, count(*) AS lookup_rows FROM managers GROUP BY ALL) m
       ON s.am_id IS NOT DISTINCT FROM m.am_id
