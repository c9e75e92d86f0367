-- Uses: sales, listings, managed, roster
SELECT *
FROM (
    SELECT r.manager, n.order_number, n.ordered_at, n.sku, n.seller_id,
           (SELECT count(*) FROM managed s WHERE s.manager = r.manager
              AND s.seller_id IS NOT DISTINCT FROM n.seller_id) AS shop_matches,
           (SELECT count(*) FROM listings l WHERE l.listed_month IN ('2017-12', '2018-01')
              AND l.sku IS NOT DISTINCT FROM n.sku) AS listing_matches
    FROM sales n, roster r
    WHERE n.sale_month IN ('2017-12', '2018-01')
)
WHERE shop_matches > 0 AND listing_matches > 0
