-- Uses: scorecards, prior_scorecards
SELECT shop_id, c.manager, p.listings_m AS prior_listings_m, c.listings_m,
       p.gmv_m AS prior_gmv_m, c.gmv_m
FROM scorecards c JOIN prior_scorecards p USING (report_month, shop_id)
WHERE report_month = '2017-12'
  AND (c.listings_m <> p.listings_m OR c.gmv_m IS DISTINCT FROM p.gmv_m)
