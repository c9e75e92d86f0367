-- Uses: scorecards
SELECT shop_id, seller_id, gmv_m, gmv_2m FROM scorecards WHERE report_month = '2018-01'
