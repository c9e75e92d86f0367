-- Uses: sales, managed
WITH ranked AS (
    SELECT manager, shop_id, sale_month, CAST(sum(amount) AS DECIMAL(18, 2)) AS total,
           row_number() OVER (PARTITION BY manager, sale_month
                              ORDER BY sum(amount) DESC, shop_id) AS place
    FROM managed JOIN sales USING (seller_id) WHERE amount IS NOT NULL
    GROUP BY manager, shop_id, sale_month
)
SELECT m.manager, m.place AS place_m, m.shop_id, m.total AS gmv_m,
       p.place AS place_prev_m, p.total AS gmv_prev_m
FROM ranked m LEFT JOIN ranked p ON p.shop_id = m.shop_id AND p.sale_month = '2017-12'
WHERE m.sale_month = '2018-01' AND m.place <= 20
