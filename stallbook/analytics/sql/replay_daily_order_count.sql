-- Uses: sales
WITH runs AS (
    SELECT CAST(moment AS DATE) AS run_date,
           strftime(moment - to_months(CAST(day(moment) < 5 AS INTEGER)), '%Y-%m') AS report_month
    FROM generate_series(DATE '2017-01-05', DATE '2018-02-04', INTERVAL 1 DAY) AS days(moment)
)
SELECT run_date, report_month, count(DISTINCT order_number) AS order_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS gmv
FROM runs LEFT JOIN sales ON sale_month = report_month AND sale_day < run_date
GROUP BY run_date, report_month
