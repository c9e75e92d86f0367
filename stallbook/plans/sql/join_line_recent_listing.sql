-- Uses: sales, listings
SELECT order_number, ordered_at, sku, seller_id,
       (SELECT nullif(count(*), 0) FROM listings l WHERE l.sku IS NOT DISTINCT FROM n.sku
          AND listed_month IN ('2017-12', '2018-01')) AS listing_matches
FROM sales n WHERE sale_month IN ('2017-12', '2018-01')
