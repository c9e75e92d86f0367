-- Uses: sales
SELECT DISTINCT month_start, CAST(month_start - INTERVAL 1 MONTH AS DATE) AS previous_month
FROM sales WHERE month_start IS NOT NULL
