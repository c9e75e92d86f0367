-- Uses: sales, prior_sales
WITH older AS (SELECT DISTINCT sale_month, order_number FROM prior_sales),
newer AS (SELECT DISTINCT sale_month, order_number FROM sales),
added AS (SELECT * FROM newer EXCEPT SELECT * FROM older),
dropped AS (SELECT * FROM older EXCEPT SELECT * FROM newer)
SELECT report_month,
       (SELECT count(order_number) FROM older WHERE sale_month = report_month) AS prior_orders,
       (SELECT count(order_number) FROM newer WHERE sale_month = report_month) AS current_orders,
       (SELECT count(order_number) FROM added WHERE sale_month = report_month) AS orders_added,
       (SELECT count(order_number) FROM dropped WHERE sale_month = report_month) AS orders_dropped,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) FROM prior_sales
        WHERE sale_month = report_month) AS prior_gmv,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) FROM sales
        WHERE sale_month = report_month) AS current_gmv
FROM (SELECT sale_month AS report_month FROM older UNION SELECT sale_month FROM newer)
WHERE report_month IS NOT NULL
