-- Uses: sales
SELECT DISTINCT month_start, concat(year(month_start), month(month_start)) AS period_id,
       monthname(month_start) AS period_title
FROM sales WHERE month_start IS NOT NULL
