-- Uses: order_counts, prior_order_counts
SELECT * FROM prior_order_counts WHERE report_month = '2017-12'
UNION ALL
SELECT * FROM order_counts WHERE report_month IN ('2018-01', '2018-02')
