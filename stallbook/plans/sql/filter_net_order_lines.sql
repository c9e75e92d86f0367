-- Uses: sales
SELECT order_number, ordered_at, order_status, line_status, sku, seller_id,
       amount AS gmv, sale_month, sale_day
FROM sales
