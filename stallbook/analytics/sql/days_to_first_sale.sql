-- Uses: sales, listings, managed
WITH opened AS (
    SELECT shop_id, manager, seller_id, min(listed_on) AS first_listed_on
    FROM managed LEFT JOIN listings USING (shop_id)
    GROUP BY ALL
)
SELECT shop_id, manager, first_listed_on, min(sale_day) AS first_sold_on,
       CAST(min(sale_day) - first_listed_on AS INTEGER) AS days_waited
FROM opened o LEFT JOIN sales n ON n.seller_id = o.seller_id AND sale_day >= first_listed_on
GROUP BY shop_id, manager, first_listed_on
