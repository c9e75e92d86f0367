WITH dated AS (
    SELECT dump, source_table,
           TRY_CAST(regexp_extract(written, '^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}') AS DATE) AS day
    FROM (
        SELECT 'prior', 'order_lines', ordered_at FROM prior_order_lines
        UNION ALL SELECT 'prior', 'products', created_at FROM prior_products
        UNION ALL SELECT 'prior', 'shops', NULL FROM prior_shops
        UNION ALL SELECT 'current', 'order_lines', ordered_at FROM order_lines
        UNION ALL SELECT 'current', 'products', created_at FROM products
        UNION ALL SELECT 'current', 'shops', NULL FROM shops
    ) AS all_rows(dump, source_table, written)
),
offers AS (
    SELECT turn, run_date, source_table, count(dated.dump) AS delivered_rows,
           max(day) FILTER (day <= run_date) AS newest_day,
           source_table <> 'shops' AND coalesce(run_date - newest_day > 7, true) AS is_stale
    FROM (VALUES (1, DATE '2018-01-15', 'prior'), (2, DATE '2018-02-04', 'current'),
                 (3, DATE '2018-02-05', 'prior')) AS deliveries(turn, run_date, dump)
    CROSS JOIN (VALUES ('order_lines'), ('products'), ('shops')) AS tables(source_table)
    LEFT JOIN dated USING (dump, source_table)
    GROUP BY turn, run_date, source_table
),
after_first AS (
    SELECT *, false AS has_shrunk, NOT bool_or(is_stale) OVER () AS accepted,
           if(accepted, delivered_rows, 0) AS stored_rows
    FROM offers WHERE turn = 1
),
after_second AS (
    SELECT o.*, 100 * o.delivered_rows < 98 * kept AS has_shrunk,
           NOT bool_or(is_stale OR 100 * o.delivered_rows < 98 * kept) OVER () AS accepted,
           if(accepted, delivered_rows, kept) AS stored_rows
    FROM offers o JOIN (SELECT source_table, stored_rows AS kept FROM after_first) USING (source_table)
    WHERE turn = 2
),
after_third AS (
    SELECT o.*, 100 * o.delivered_rows < 98 * kept AS has_shrunk,
           NOT bool_or(is_stale OR 100 * o.delivered_rows < 98 * kept) OVER () AS accepted,
           if(accepted, delivered_rows, kept) AS stored_rows
    FROM offers o JOIN (SELECT source_table, stored_rows AS kept FROM after_second) USING (source_table)
    WHERE turn = 3
)
SELECT * EXCLUDE (turn) FROM (FROM after_first UNION ALL FROM after_second UNION ALL FROM after_third)
