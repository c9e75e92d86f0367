-- Uses: typed_lines, typed_products
SELECT source_table, order_status, item_status, is_counted, count(*) AS row_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS total_amount,
       min(sale_month) AS first_month, max(sale_month) AS last_month
FROM (
    SELECT 'order_lines' AS source_table, order_status, line_status AS item_status,
           is_net AS is_counted, amount, sale_month
    FROM typed_lines
    UNION ALL
    SELECT 'products', NULL, status, is_listed, list_price, listed_month FROM typed_products
)
GROUP BY ALL
