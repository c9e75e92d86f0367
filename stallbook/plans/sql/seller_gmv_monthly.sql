-- Uses: sales
WITH covered AS (
    SELECT seller_id, month_start FROM sales
    UNION
    SELECT seller_id, CAST(month_start + INTERVAL 1 MONTH AS DATE) FROM sales
)
SELECT c.seller_id, strftime(c.month_start, '%Y-%m') AS report_month,
       count(*) FILTER (n.month_start = c.month_start) AS lines_m,
       CAST(sum(amount) FILTER (n.month_start = c.month_start) AS DECIMAL(18, 2)) AS gmv_m,
       CAST(sum(amount) AS DECIMAL(18, 2)) AS gmv_2m
FROM covered c
JOIN sales n ON n.seller_id = c.seller_id
            AND datediff('month', n.month_start, c.month_start) IN (0, 1)
GROUP BY c.seller_id, c.month_start
