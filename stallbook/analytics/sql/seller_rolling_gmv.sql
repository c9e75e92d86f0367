-- Uses: sales
WITH days AS (
    SELECT seller_id, sale_day, count(*) AS line_count,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS gmv_day
    FROM sales GROUP BY seller_id, sale_day
)
SELECT d.*,
       CAST(sum(e.gmv_day) FILTER (d.sale_day - e.sale_day < 30) AS DECIMAL(18, 2)) AS gmv_30d,
       CAST(sum(e.gmv_day) AS DECIMAL(18, 2)) AS gmv_60d
FROM days d JOIN days e ON d.seller_id = e.seller_id AND d.sale_day - e.sale_day BETWEEN 0 AND 59
GROUP BY ALL
