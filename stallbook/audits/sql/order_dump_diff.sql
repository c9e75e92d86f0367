SELECT * EXCLUDE (is_current), count(*) FILTER (NOT is_current) AS prior_copies,
       count(*) FILTER (is_current) AS current_copies
FROM (SELECT *, true AS is_current FROM order_lines UNION ALL SELECT *, false FROM prior_order_lines)
GROUP BY ALL HAVING prior_copies <> current_copies
