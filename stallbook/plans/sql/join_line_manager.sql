-- Uses: sales, managed
SELECT order_number, ordered_at, sku, n.seller_id, manager, shop_matches
FROM sales n
LEFT JOIN (SELECT seller_id, manager, count(*) AS shop_matches FROM managed GROUP BY ALL) s
       ON n.seller_id IS NOT DISTINCT FROM s.seller_id
WHERE sale_month IN ('2017-12', '2018-01')
