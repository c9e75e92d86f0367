-- Uses: sales
WITH baskets AS (
    SELECT sale_month, count(*) AS basket_lines, count(DISTINCT seller_id) AS sellers,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS value
    FROM sales WHERE sale_month IS NOT NULL AND order_number IS NOT NULL
    GROUP BY sale_month, order_number
)
SELECT sale_month, basket_lines, count(*) AS order_count,
       count(*) FILTER (sellers > 1) AS multi_seller_orders,
       CAST(sum(value) AS DECIMAL(18, 2)) AS gmv,
       list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value
FROM baskets GROUP BY sale_month, basket_lines
