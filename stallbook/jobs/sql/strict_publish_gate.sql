-- Uses: assignments, unreadable
WITH checks(check_name, offenders) AS (
    SELECT 'repeated_shop', count(*)
    FROM (SELECT shop_id FROM assignments GROUP BY shop_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'listing_date', count(*) FROM unreadable WHERE column_name = 'created_at'
    UNION ALL
    SELECT 'line_date', count(*) FROM unreadable WHERE column_name = 'ordered_at'
    UNION ALL
    SELECT 'line_amount', count(*) FROM unreadable WHERE column_name = 'gmv' AND blocks_report
)
SELECT *, offenders = 0 AS passed, max(offenders) OVER () = 0 AS published FROM checks
