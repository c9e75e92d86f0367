-- Uses: scorecards
SELECT * EXCLUDE (report_month) FROM scorecards WHERE report_month = '2018-01'
