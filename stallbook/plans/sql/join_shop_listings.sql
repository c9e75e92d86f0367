-- Uses: managed, listings
SELECT shop_id, manager, product_id, sku, created_at FROM managed LEFT JOIN listings USING (shop_id)
