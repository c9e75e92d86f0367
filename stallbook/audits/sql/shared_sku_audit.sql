-- Uses: sales, listings
SELECT sku, count(DISTINCT product_id) AS product_count, count(DISTINCT shop_id) AS shop_count,
       min(created_at) FILTER (listed_month IS NOT NULL) AS first_listed_at,
       max(created_at) FILTER (listed_month IS NOT NULL) AS last_listed_at,
       (SELECT count(*) FROM sales n WHERE n.sku = l.sku) AS net_lines
FROM listings l WHERE sku IS NOT NULL
GROUP BY sku HAVING product_count > 1
