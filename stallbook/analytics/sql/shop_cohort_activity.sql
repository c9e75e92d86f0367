-- Uses: listings
WITH dated AS (
    SELECT *, min(month_start) OVER (PARTITION BY shop_id) AS cohort
    FROM listings WHERE shop_id IS NOT NULL AND month_start IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT shop_id) AS cohort_shops FROM dated GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       CAST(datediff('month', cohort, month_start) AS INTEGER) AS months_since, cohort_shops,
       count(DISTINCT shop_id) AS active_shops, count(sku) AS listings,
       active_shops / cohort_shops AS retention
FROM dated JOIN sizes USING (cohort)
GROUP BY cohort, month_start, cohort_shops
