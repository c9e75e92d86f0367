-- Uses: reports, prior_reports
SELECT * FROM prior_reports WHERE report_month = '2017-12'
UNION ALL
SELECT * FROM reports WHERE report_month = '2018-01'
