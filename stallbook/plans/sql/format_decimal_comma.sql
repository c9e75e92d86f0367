-- Uses: sales
SELECT seller_id, sale_month, CAST(sum(amount) AS DECIMAL(18, 2)) AS gmv,
       coalesce(regexp_replace(CAST(sum(amount) AS VARCHAR), '\.(.)0?', ',\1'), '0') AS gmv_text
FROM sales WHERE seller_id IS NOT NULL AND sale_month IS NOT NULL
GROUP BY seller_id, sale_month
