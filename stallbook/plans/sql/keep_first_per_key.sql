-- Uses: sales
SELECT seller_id, ordered_at, order_number, sku, amount AS gmv
FROM sales WHERE seller_id IS NOT NULL AND sale_month IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY ordered_at, order_number, sku, amount) = 1
