-- Uses: listings
SELECT shop_id, product_id, created_at, sku, status, price
FROM listings
QUALIFY row_number() OVER (
    PARTITION BY shop_id
    ORDER BY listed_month IS NULL, created_at NULLS LAST, product_id,
             sku NULLS FIRST, status, price NULLS FIRST) = 1
