-- Uses: typed_lines
SELECT gmv, count(*) AS line_count, amount FROM typed_lines GROUP BY gmv, amount
