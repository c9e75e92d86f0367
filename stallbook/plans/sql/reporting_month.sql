-- Uses: sales
SELECT sale_month,
       CAST(month_start - to_months(CAST(day(sale_day) < 5 AS INTEGER)) AS DATE) AS open_month,
       count(*) AS line_count
FROM sales WHERE sale_day IS NOT NULL
GROUP BY ALL
