-- Uses: manager_kpis, prior_manager_kpis
SELECT * FROM prior_manager_kpis WHERE report_month = '2017-12'
UNION ALL
SELECT * FROM manager_kpis WHERE report_month IN ('2018-01', '2018-02')
