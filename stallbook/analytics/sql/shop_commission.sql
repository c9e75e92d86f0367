-- Uses: sales, listings, managed
WITH rated AS (
    SELECT *, CASE WHEN regexp_full_match(commission_rate, ' *[+-]?[0-9]{1,12}(\.[0-9]+)? *')
                   THEN TRY_CAST(trim(commission_rate) AS DECIMAL(20, 19)) END AS rate
    FROM managed
),
own AS (
    SELECT s.shop_id, n.amount
    FROM managed s JOIN sales n USING (seller_id)
    WHERE sale_month = '2018-01'
      AND EXISTS (SELECT 1 FROM listings l WHERE l.shop_id = s.shop_id AND l.sku = n.sku)
)
SELECT r.shop_id, manager, count(own.shop_id) AS own_lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS own_gmv,
       CASE WHEN rate BETWEEN 0 AND 1
            THEN CAST(round(own_gmv * rate, 2) AS DECIMAL(18, 2)) END AS commission
FROM rated r LEFT JOIN own ON own.shop_id = r.shop_id
GROUP BY r.shop_id, manager, rate
