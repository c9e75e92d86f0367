WITH versions AS (
    SELECT *
    FROM (SELECT true AS is_current, * FROM products UNION ALL SELECT false, * FROM prior_products)
    QUALIFY row_number() OVER (
        PARTITION BY is_current, product_id
        ORDER BY status, sku, created_at, created_by, shop_id, shop_name, price) = 1
),
newer AS (SELECT * EXCLUDE (is_current) FROM versions WHERE is_current),
older AS (SELECT * EXCLUDE (is_current) FROM versions WHERE NOT is_current),
same AS (SELECT * FROM newer INTERSECT SELECT * FROM older)
SELECT n.*,
       CASE WHEN o.product_id IS NULL THEN 'inserted'
            WHEN n.product_id IN (SELECT product_id FROM same) THEN 'unchanged'
            ELSE 'updated' END AS change_kind,
       o.status AS prior_status
FROM newer n LEFT JOIN older o ON n.product_id = o.product_id
UNION ALL
SELECT *, 'deleted', status FROM older WHERE product_id NOT IN (SELECT product_id FROM newer)
