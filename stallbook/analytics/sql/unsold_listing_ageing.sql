-- Uses: sales, listings
SELECT shop_id, count(*) AS unsold_count, count(*) FILTER (age <= 29) AS age_0_29,
       count(*) FILTER (age BETWEEN 30 AND 89) AS age_30_89,
       count(*) FILTER (age BETWEEN 90 AND 364) AS age_90_364,
       count(*) FILTER (age >= 365) AS age_365_up,
       CAST(coalesce(sum(list_price), 0) AS DECIMAL(18, 2)) AS asking_value,
       CAST(max(age) AS INTEGER) AS oldest_days
FROM (SELECT *, DATE '2018-02-04' - listed_on AS age FROM listings) l
WHERE status = 'published' AND shop_id IS NOT NULL AND sku IS NOT NULL AND age >= 0
  AND NOT EXISTS (SELECT 1 FROM sales n WHERE n.sku = l.sku)
GROUP BY shop_id
