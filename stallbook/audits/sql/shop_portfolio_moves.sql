-- Uses: managed, prior_managed
SELECT shop_id, p.manager AS prior_manager, m.manager,
       CASE WHEN p.manager IS NULL THEN 'gained'
            WHEN m.manager IS NOT NULL THEN 'moved'
            WHEN p.shop_id IN (SELECT shop_id FROM shops) THEN 'released'
            ELSE 'deleted' END AS move_kind
FROM prior_managed p FULL JOIN managed m USING (shop_id)
WHERE p.manager IS DISTINCT FROM m.manager
