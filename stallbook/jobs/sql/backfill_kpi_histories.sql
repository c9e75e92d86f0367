-- Uses: manager_kpis, order_counts
SELECT * FROM manager_kpis JOIN order_counts USING (report_month) WHERE report_month <= '2018-01'
