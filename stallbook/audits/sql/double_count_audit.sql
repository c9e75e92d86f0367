-- Uses: weighted_lines
SELECT manager,
       CAST(coalesce(sum(s * l), 0) AS BIGINT) AS lines_sold,
       count(*) FILTER (has_keys) AS plain_lines,
       CAST(coalesce(sum(s * l) FILTER (NOT has_keys), 0) AS BIGINT) AS from_null_keys,
       CAST(coalesce(sum(s - 1) FILTER (has_keys), 0) AS BIGINT) AS from_extra_shops,
       CAST(coalesce(sum(s * (l - 1)) FILTER (has_keys), 0) AS BIGINT) AS from_extra_listings
FROM roster
LEFT JOIN (SELECT manager, shop_matches AS s, listing_matches AS l,
                  sku IS NOT NULL AND seller_id IS NOT NULL AS has_keys
           FROM weighted_lines) USING (manager)
GROUP BY manager
