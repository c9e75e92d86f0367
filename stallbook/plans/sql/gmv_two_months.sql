-- Uses: sales
SELECT seller_id, CAST(sum(amount) AS DECIMAL(18, 2)) AS gmv_2m
FROM sales WHERE seller_id IS NOT NULL AND sale_month IN ('2017-12', '2018-01')
GROUP BY seller_id
