-- Uses: sales, listings
SELECT order_number, ordered_at, n.sku, amount AS gmv, product_id, list_price,
       CAST(sale_day - listed_on AS INTEGER) AS days_listed,
       CAST(list_price - amount AS DECIMAL(18, 2)) AS discount
FROM (SELECT *, row_number() OVER () AS line FROM sales) n
LEFT JOIN listings l ON l.sku = n.sku AND listed_on <= sale_day
QUALIFY row_number() OVER (
    PARTITION BY line ORDER BY created_at DESC, product_id DESC, list_price DESC NULLS LAST) = 1
