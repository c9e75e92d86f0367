-- Uses: sales, listings, managed, periods, roster
WITH triples AS (
    SELECT p.report_month, s.manager
    FROM sales n
    JOIN managed s ON n.seller_id IS NOT DISTINCT FROM s.seller_id
    JOIN listings l ON n.sku IS NOT DISTINCT FROM l.sku
    JOIN periods p ON n.sale_month IN (p.report_month, p.month_before)
                  AND l.listed_month IN (p.report_month, p.month_before)
)
SELECT p.report_month, r.manager,
       (SELECT count(*) FROM triples t
        WHERE t.report_month = p.report_month AND t.manager = r.manager) AS lines_sold
FROM periods p, roster r
