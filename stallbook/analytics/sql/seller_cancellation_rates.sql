-- Uses: typed_lines
SELECT seller_id, sale_month, count(*) AS paid_lines, count(*) FILTER (NOT is_net) AS lost_lines,
       CAST(coalesce(sum(amount) FILTER (NOT is_net), 0) AS DECIMAL(18, 2)) AS lost_gmv,
       lost_lines / paid_lines AS lost_rate,
       sum(lost_lines) OVER month / sum(paid_lines) OVER month AS market_rate
FROM typed_lines WHERE order_status = 'paid' AND sale_month IS NOT NULL
GROUP BY seller_id, sale_month
WINDOW month AS (PARTITION BY sale_month)
QUALIFY seller_id IS NOT NULL
