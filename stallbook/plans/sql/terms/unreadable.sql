-- Uses: sales, listings
SELECT 'order_lines' AS source_table, order_number AS record_key, 'ordered_at' AS column_name,
       ordered_at AS raw_value, true AS blocks_report
FROM sales WHERE ordered_at IS NOT NULL AND sale_month IS NULL
UNION ALL
SELECT 'order_lines', order_number, 'gmv', gmv,
       coalesce(sale_month IN ('2017-12', '2018-01'), false)
FROM sales WHERE gmv IS NOT NULL AND amount IS NULL
UNION ALL
SELECT 'products', product_id, 'created_at', created_at, true
FROM listings WHERE created_at IS NOT NULL AND listed_month IS NULL
