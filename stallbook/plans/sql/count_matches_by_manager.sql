-- Uses: weighted_lines
SELECT r.manager, m.sale_month,
       (SELECT CAST(coalesce(sum(shop_matches * listing_matches), 0) AS BIGINT)
        FROM weighted_lines w
        WHERE w.manager = r.manager AND left(ordered_at, 7) = m.sale_month) AS lines_sold
FROM roster r, (VALUES ('2017-12'), ('2018-01')) m(sale_month)
