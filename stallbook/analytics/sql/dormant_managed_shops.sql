-- Uses: sales, listings, managed
SELECT shop_id, manager,
       (SELECT max(listed_month) FROM listings l
        WHERE l.shop_id = s.shop_id AND listed_month < '2017-12') AS last_listing_month,
       (SELECT max(sale_month) FROM sales n
        WHERE n.seller_id = s.seller_id AND sale_month < '2017-12') AS last_sale_month,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) FROM sales n
        WHERE n.seller_id = s.seller_id AND sale_month < '2017-12') AS past_gmv
FROM managed s
WHERE NOT EXISTS (SELECT 1 FROM listings l
                  WHERE l.shop_id = s.shop_id AND listed_month IN ('2017-12', '2018-01'))
  AND NOT EXISTS (SELECT 1 FROM sales n
                  WHERE n.seller_id = s.seller_id AND sale_month IN ('2017-12', '2018-01'))
