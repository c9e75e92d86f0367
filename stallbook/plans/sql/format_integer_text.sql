-- Uses: reports
SELECT shop_id, first_month, first_year, listings_m, listings_prev_m
FROM reports WHERE report_month = '2018-01'
