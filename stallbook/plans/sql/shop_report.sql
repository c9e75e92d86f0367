-- Uses: reports
SELECT * EXCLUDE (report_month) FROM reports WHERE report_month = '2018-01' ORDER BY row_no
