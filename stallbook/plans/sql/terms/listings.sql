-- Uses: typed_products
SELECT * FROM typed_products WHERE is_listed
