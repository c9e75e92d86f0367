-- Uses: scorecards
SELECT shop_id, first_listed_at FROM scorecards WHERE report_month = '2018-01'
ORDER BY first_listed_at NULLS LAST, shop_id
