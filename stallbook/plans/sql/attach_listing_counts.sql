-- Uses: scorecards
SELECT shop_id, manager, listings_m, listings_prev_m FROM scorecards WHERE report_month = '2018-01'
