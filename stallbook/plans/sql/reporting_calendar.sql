-- Uses: typed_lines
SELECT DISTINCT sale_day AS run_date,
       CAST(month_start - to_months(CAST(day(sale_day) < 5 AS INTEGER)) AS DATE) AS report_month,
       CAST(report_month - INTERVAL 1 MONTH AS DATE) AS previous_month,
       concat(year(report_month), month(report_month)) AS period_id,
       monthname(report_month) AS period_title,
       day(sale_day) = 5 AS opens_month
FROM typed_lines WHERE sale_day IS NOT NULL
