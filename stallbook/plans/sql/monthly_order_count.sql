-- Uses: order_counts
SELECT * FROM order_counts WHERE report_month = '2018-01'
