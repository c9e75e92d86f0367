-- Uses: listings
SELECT shop_id, min(created_at) AS first_listed_at,
       CAST(month(min(month_start)) AS INTEGER) AS first_month,
       CAST(year(min(month_start)) AS INTEGER) AS first_year
FROM listings WHERE shop_id IS NOT NULL AND listed_month IS NOT NULL
GROUP BY shop_id
