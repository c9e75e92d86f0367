-- Uses: scorecards, manager_kpis, order_counts
-- Uses: prior_scorecards, prior_manager_kpis, prior_order_counts
SELECT stage, manager, count(shop_id) AS report_rows,
       CAST(coalesce(sum(listings_m), 0) AS BIGINT) AS listings_m, lines_sold, order_count
FROM (
    SELECT 'before' AS stage, *
    FROM prior_manager_kpis JOIN prior_order_counts USING (report_month)
    LEFT JOIN prior_scorecards USING (report_month, manager)
    UNION ALL
    SELECT 'after', *
    FROM manager_kpis JOIN order_counts USING (report_month)
    LEFT JOIN scorecards USING (report_month, manager)
)
WHERE report_month = '2018-01'
GROUP BY stage, manager, lines_sold, order_count
