-- Uses: sales, managed
WITH lines AS (
    SELECT seller_id, amount,
           (SELECT count(*) FROM managed s WHERE s.seller_id = n.seller_id) AS shown
    FROM sales n WHERE sale_month = '2018-01'
)
SELECT CASE WHEN seller_id IS NULL THEN 'no_seller'
            WHEN shown > 1 THEN 'several_managed_shops'
            WHEN shown = 1 THEN 'one_managed_shop'
            WHEN seller_id IN (SELECT seller_id FROM assignments) THEN 'only_repeated_shops'
            WHEN seller_id IN (SELECT seller_id FROM shops) THEN 'unmanaged'
            ELSE 'without_shop' END AS standing,
       count(DISTINCT seller_id) AS seller_count, count(*) AS line_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS gmv,
       CAST(coalesce(sum(amount * shown), 0) AS DECIMAL(18, 2)) AS reported_gmv
FROM lines GROUP BY 1
