-- Uses: sales, assignments
SELECT seller_id,
       CAST(row_number() OVER (ORDER BY sum(amount) DESC, seller_id) AS INTEGER) AS place,
       CAST(sum(amount) AS DECIMAL(18, 2)) AS gmv_2m, count(*) AS lines_2m,
       (SELECT count(DISTINCT shop_id) FROM shops s WHERE s.seller_id = n.seller_id) AS shop_count
FROM sales n
WHERE seller_id IS NOT NULL AND sale_month IN ('2017-12', '2018-01')
  AND NOT EXISTS (SELECT 1 FROM assignments a WHERE a.seller_id = n.seller_id)
GROUP BY seller_id HAVING count(amount) > 0
QUALIFY place <= 100
