-- Uses: sales
SELECT sale_month, order_number, ordered_at, sku, seller_id, amount AS gmv
FROM sales WHERE sale_month IS NOT NULL
