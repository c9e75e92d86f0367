-- Uses: sales, listings, managed, periods
SELECT p.report_month, s.*,
       (SELECT min(created_at) FROM listings l
        WHERE l.shop_id = s.shop_id AND listed_month IS NOT NULL) AS first_listed_at,
       (SELECT CAST(month(min(month_start)) AS INTEGER) FROM listings l
        WHERE l.shop_id = s.shop_id) AS first_month,
       (SELECT CAST(year(min(month_start)) AS INTEGER) FROM listings l
        WHERE l.shop_id = s.shop_id) AS first_year,
       (SELECT count(sku) FROM listings l
        WHERE l.shop_id = s.shop_id AND listed_month = p.report_month) AS listings_m,
       (SELECT count(sku) FROM listings l
        WHERE l.shop_id = s.shop_id AND listed_month = p.month_before) AS listings_prev_m,
       (SELECT CAST(sum(amount) AS DECIMAL(18, 2)) FROM sales n
        WHERE n.seller_id = s.seller_id AND sale_month = p.report_month) AS gmv_m,
       '' AS products_sold_2m,
       (SELECT CAST(sum(amount) AS DECIMAL(18, 2)) FROM sales n
        WHERE n.seller_id = s.seller_id AND sale_month IN (p.report_month, p.month_before)) AS gmv_2m
FROM managed s, periods p
