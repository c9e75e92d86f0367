-- Uses: sales
SELECT sale_month, count(DISTINCT order_number) AS order_count
FROM sales WHERE sale_month IS NOT NULL
GROUP BY sale_month
