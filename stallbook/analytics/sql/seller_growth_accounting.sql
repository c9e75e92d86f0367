-- Uses: sales
WITH active AS (
    SELECT seller_id, month_start, sum(amount) AS gmv,
           month_start = min(month_start) OVER (PARTITION BY seller_id) AS is_first
    FROM sales WHERE seller_id IS NOT NULL AND month_start IS NOT NULL
    GROUP BY seller_id, month_start
),
shifted AS (
    SELECT * REPLACE (CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start) FROM active
)
SELECT strftime(month_start, '%Y-%m') AS report_month,
       CASE WHEN m.is_first IS NULL THEN 'lapsed' WHEN m.is_first THEN 'new'
            WHEN p.is_first IS NULL THEN 'returning' ELSE 'retained' END AS seller_state,
       count(*) AS seller_count,
       CAST(coalesce(sum(m.gmv), 0) AS DECIMAL(18, 2)) AS gmv_m,
       CAST(coalesce(sum(p.gmv), 0) AS DECIMAL(18, 2)) AS gmv_prev_m
FROM active m FULL JOIN shifted p USING (seller_id, month_start)
WHERE month_start <= (SELECT max(month_start) FROM active)
GROUP BY ALL
