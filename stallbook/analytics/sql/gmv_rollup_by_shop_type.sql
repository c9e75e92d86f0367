-- Uses: scorecards
WITH members AS (
    SELECT CAST(depth AS INTEGER) AS group_depth,
           CASE WHEN depth >= 1 THEN s.manager END AS manager,
           CASE WHEN depth >= 2 THEN s.shop_type END AS shop_type,
           CASE WHEN depth >= 3 THEN s.pro_type END AS pro_type,
           seller_id, gmv_m, count(*) AS shops
    FROM scorecards s, range(4) AS depths(depth) WHERE report_month = '2018-01'
    GROUP BY ALL
    UNION ALL
    SELECT 0, NULL, NULL, NULL, NULL, NULL, 0
)
SELECT group_depth, manager, shop_type, pro_type, CAST(sum(shops) AS BIGINT) AS shop_count,
       count(seller_id) AS seller_count, CAST(coalesce(sum(gmv_m), 0) AS DECIMAL(18, 2)) AS gmv_m
FROM members GROUP BY ALL
