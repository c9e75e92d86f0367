-- Uses: scorecards
WITH shop_rows AS (SELECT * FROM scorecards WHERE report_month = '2018-01'),
sold AS (
    SELECT manager, count(DISTINCT order_number) FILTER (sale_month = '2018-01') AS orders,
           sum(amount) FILTER (sale_month = '2018-01') AS gmv,
           sum(amount) FILTER (sale_month = '2017-12') AS gmv_before
    FROM sales JOIN (SELECT DISTINCT manager, seller_id FROM managed) USING (seller_id)
    GROUP BY manager
)
SELECT manager, count(shop_id) AS shop_count,
       count(*) FILTER (first_year = 2018 AND first_month = 1) AS new_shops,
       CAST(coalesce(sum(listings_m), 0) AS BIGINT) AS listings_m,
       count(DISTINCT seller_id) AS seller_count, coalesce(max(orders), 0) AS order_count,
       CAST(coalesce(max(gmv), 0) AS DECIMAL(18, 2)) AS gmv_m,
       CAST(coalesce(max(gmv_before), 0) AS DECIMAL(18, 2)) AS gmv_prev_m
FROM roster LEFT JOIN shop_rows USING (manager) LEFT JOIN sold USING (manager)
GROUP BY manager
