-- Uses: sales
SELECT order_number, count(*) AS line_count, count(sku) AS sku_count,
       count(seller_id) AS seller_count, count(amount) AS gmv_count
FROM sales WHERE sale_month = '2018-01' AND order_number IS NOT NULL
GROUP BY order_number
