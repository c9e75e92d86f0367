-- Uses: scorecards
SELECT report_month, shop_id, manager, first_listed_at, listings_m, listings_prev_m, gmv_m, gmv_2m
FROM scorecards WHERE report_month <= '2018-01'
