-- Uses: sales, periods
SELECT report_month, count(DISTINCT order_number) AS order_count
FROM periods LEFT JOIN sales ON sale_month = report_month
GROUP BY report_month
