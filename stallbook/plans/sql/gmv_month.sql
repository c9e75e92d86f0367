-- Uses: sales
SELECT seller_id, CAST(sum(amount) AS DECIMAL(18, 2)) AS gmv_m
FROM sales WHERE seller_id IS NOT NULL AND sale_month = '2018-01'
GROUP BY seller_id
