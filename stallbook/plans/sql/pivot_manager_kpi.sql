-- Uses: manager_kpis
SELECT report_month,
       CAST(max(lines_sold) FILTER (manager = 'Ada') AS VARCHAR) AS ada,
       CAST(max(lines_sold) FILTER (manager = 'Zoé') AS VARCHAR) AS zoe,
       CAST(max(lines_sold) FILTER (manager = 'Ben') AS VARCHAR) AS ben
FROM manager_kpis WHERE report_month = '2018-01'
GROUP BY report_month
