-- Uses: sales, listings, managed
WITH recent AS (
    SELECT shop_id, sku,
           sku IN (SELECT sku FROM sales WHERE sale_month IN ('2017-12', '2018-01')) AS sold
    FROM listings WHERE listed_month IN ('2017-12', '2018-01')
)
SELECT shop_id, manager, count(DISTINCT sku) AS listed_skus,
       count(DISTINCT sku) FILTER (sold) AS sold_skus,
       sold_skus / nullif(listed_skus, 0) AS sell_through
FROM managed LEFT JOIN recent USING (shop_id)
GROUP BY shop_id, manager
