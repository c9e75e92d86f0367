-- Uses: sales
WITH sellers AS (
    SELECT seller_id, CAST(sum(amount) AS DECIMAL(18, 2)) AS gmv_2m
    FROM sales WHERE seller_id IS NOT NULL AND sale_month IN ('2017-12', '2018-01')
    GROUP BY seller_id HAVING gmv_2m > 0
)
SELECT seller_id, row_number() OVER ranking AS place, gmv_2m,
       CAST(sum(gmv_2m) OVER ranking AS DECIMAL(18, 2)) AS cumulative_gmv,
       CAST(gmv_2m AS DOUBLE) / sum(gmv_2m) OVER () AS gmv_share,
       CAST(cumulative_gmv AS DOUBLE) / sum(gmv_2m) OVER () AS cumulative_share
FROM sellers
WINDOW ranking AS (ORDER BY gmv_2m DESC, seller_id)
