WITH cells AS (
    SELECT 'order_lines' AS source_table, *
    FROM order_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', * FROM products UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shops', * FROM shops UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'managers', * FROM managers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT *, count(value) OVER (PARTITION BY source_table, column_name, value) AS copies FROM cells
),
every_column AS (
    SELECT table_name AS source_table, column_name FROM information_schema.columns
    WHERE table_name IN ('order_lines', 'products', 'shops', 'managers')
)
SELECT source_table, column_name, count(copies) AS row_count,
       count(copies) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       CAST(max(length(value)) AS INTEGER) AS max_length,
       first(value ORDER BY copies DESC, value) AS top_value, coalesce(max(copies), 0) AS top_count
FROM every_column LEFT JOIN counted USING (source_table, column_name)
GROUP BY source_table, column_name
