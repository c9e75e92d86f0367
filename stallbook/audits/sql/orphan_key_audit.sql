WITH links(link_name, key, matches) AS (
    SELECT 'order_lines.sku', sku, (SELECT count(*) FROM products r WHERE r.sku = t.sku)
    FROM order_lines t
    UNION ALL
    SELECT 'order_lines.seller_id', seller_id,
           (SELECT count(*) FROM shops r WHERE r.seller_id = t.seller_id)
    FROM order_lines t
    UNION ALL
    SELECT 'products.shop_id', shop_id, (SELECT count(*) FROM shops r WHERE r.shop_id = t.shop_id)
    FROM products t
    UNION ALL
    SELECT 'shops.am_id', am_id, (SELECT count(*) FROM managers r WHERE r.am_id = t.am_id)
    FROM shops t
)
SELECT link_name, count(matches) AS total_rows, count(matches) - count(key) AS null_rows,
       count(key) FILTER (matches = 0) AS orphan_rows, count(key) FILTER (matches = 1) AS single_rows,
       count(key) FILTER (matches > 1) AS ambiguous_rows,
       count(DISTINCT key) FILTER (matches = 0) AS orphan_keys
FROM (VALUES ('order_lines.sku'), ('order_lines.seller_id'), ('products.shop_id'), ('shops.am_id'))
     AS every_link(link_name)
LEFT JOIN links USING (link_name)
GROUP BY link_name
