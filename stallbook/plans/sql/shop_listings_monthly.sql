-- Uses: listings
SELECT m.shop_id, m.listed_month AS report_month,
       count(l.sku) FILTER (l.month_start = m.month_start) AS listings_m,
       count(l.sku) FILTER (datediff('month', l.month_start, m.month_start) = 1) AS listings_prev_m,
       count(l.sku) AS listings_to_date
FROM (SELECT DISTINCT shop_id, listed_month, month_start FROM listings) m
JOIN listings l ON l.shop_id = m.shop_id AND l.month_start <= m.month_start
GROUP BY m.shop_id, m.listed_month
