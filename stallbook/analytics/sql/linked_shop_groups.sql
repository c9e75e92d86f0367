WITH RECURSIVE uses AS (
    SELECT *
    FROM (SELECT shop_id, seller_id AS account FROM shops
          UNION
          SELECT shop_id, created_by FROM products WHERE shop_id IN (SELECT shop_id FROM shops))
    WHERE account IS NOT NULL AND NOT EXISTS (SELECT 1 FROM managers WHERE am_id = account)
),
links AS (SELECT DISTINCT a.shop_id, b.shop_id AS other FROM uses a JOIN uses b USING (account)),
reach(shop_id, origin) AS (
    SELECT DISTINCT shop_id, shop_id FROM shops
    UNION
    SELECT other, origin FROM reach JOIN links USING (shop_id) WHERE origin < other
),
grouped AS (SELECT shop_id, min(origin) AS group_id FROM reach GROUP BY shop_id),
sizes AS (
    SELECT group_id, count(DISTINCT shop_id) AS group_shops,
           count(DISTINCT account) AS group_accounts
    FROM grouped LEFT JOIN uses USING (shop_id)
    GROUP BY group_id
)
SELECT shop_id, group_id, group_shops, group_accounts FROM grouped JOIN sizes USING (group_id)
