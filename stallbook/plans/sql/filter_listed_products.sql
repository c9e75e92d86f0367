-- Uses: listings
SELECT product_id, sku, created_at, status, created_by, shop_id, shop_name, price,
       list_price, listed_month, listed_on
FROM listings
