-- Uses: scorecards, manager_kpis, order_counts
SELECT 'shop_report' AS output_name, '2018-01' AS report_month, count(*) AS row_count,
       17 * count(*) AS cell_count, CAST(coalesce(sum(listings_m), 0) AS BIGINT) AS control_total
FROM scorecards s WHERE s.report_month = '2018-01'
UNION ALL
SELECT 'recent_listing_sales', '2018-01', count(*), count(*), CAST(sum(lines_sold) AS BIGINT)
FROM manager_kpis WHERE report_month = '2018-01'
UNION ALL
SELECT 'monthly_order_count', '2018-01', 1, 1, order_count
FROM order_counts WHERE report_month = '2018-01'
