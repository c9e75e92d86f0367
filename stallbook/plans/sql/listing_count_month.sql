-- Uses: listings
SELECT shop_id, count(sku) AS listings
FROM listings WHERE shop_id IS NOT NULL AND listed_month = '2018-01'
GROUP BY shop_id
