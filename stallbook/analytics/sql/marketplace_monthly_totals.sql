-- Uses: typed_lines, listings
WITH traded AS (
    SELECT month_start, count(DISTINCT order_number) AS gross_orders,
           count(DISTINCT order_number) FILTER (is_net) AS net_orders,
           count(DISTINCT seller_id) FILTER (is_net) AS sellers,
           sum(amount) FILTER (is_net) AS total
    FROM typed_lines GROUP BY month_start
),
listed AS (
    SELECT month_start, count(sku) AS skus,
           count(DISTINCT shop_id) FILTER (month_start = opened) AS openings
    FROM (SELECT *, min(month_start) OVER (PARTITION BY shop_id) AS opened FROM listings)
    GROUP BY month_start
),
months AS (SELECT * FROM traded FULL JOIN listed USING (month_start) WHERE month_start IS NOT NULL)
SELECT strftime(m.month_start, '%Y-%m') AS report_month,
       coalesce(m.gross_orders, 0) AS gross_orders, coalesce(m.net_orders, 0) AS net_orders,
       coalesce(m.sellers, 0) AS active_sellers, CAST(coalesce(m.total, 0) AS DECIMAL(18, 2)) AS gmv,
       coalesce(m.skus, 0) AS listings, coalesce(m.openings, 0) AS new_shops,
       CAST(gmv AS DOUBLE) / nullif(p.total, 0) AS gmv_ratio
FROM months m LEFT JOIN months p ON p.month_start + INTERVAL 1 MONTH = m.month_start
