-- Every order line with its month, day and amount, and whether it is a sale.
SELECT *,
       nullif(regexp_extract(ordered_at, '^[1-9][0-9]{3}-(0[1-9]|1[0-2])'), '') AS sale_month,
       TRY_CAST(regexp_extract(ordered_at, '^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}') AS DATE) AS sale_day,
       CAST(sale_month || '-01' AS DATE) AS month_start,
       CASE WHEN regexp_full_match(gmv, ' *[+-]?[0-9]{1,12}(\.[0-9]+)? *')
            THEN CAST(trim(gmv) AS DECIMAL(18, 2)) END AS amount,
       coalesce(order_status = 'paid' AND line_status IN (
           'TRANSFER_PROCESSED', 'TRANSFER_REQUESTED', 'SHIPPED', 'CONFIRMED',
           'DELIVERED', 'NEW', 'PENDING', 'ABORTED'), false) AS is_net
FROM order_lines
