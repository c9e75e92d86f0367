-- Uses: typed_products
SELECT product_id, created_at,
       CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month
FROM typed_products
