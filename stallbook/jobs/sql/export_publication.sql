-- Uses: reports, manager_kpis, order_counts
WITH records AS (
    SELECT 'shop_report' AS output_name, row_no,
           ['shop_id', 'slug', 'shop_type', 'pro_type', 'commission_rate', 'display_name',
            'seller_id', 'am_id', 'manager', 'first_listed_at', 'first_month', 'first_year',
            'listings_m', 'listings_prev_m', 'gmv_m', 'products_sold_2m', 'gmv_2m'] AS names,
           [shop_id, slug, shop_type, pro_type, commission_rate, display_name,
            seller_id, am_id, manager, first_listed_at, first_month, first_year,
            listings_m, listings_prev_m, gmv_m, products_sold_2m, gmv_2m] AS cells
    FROM reports WHERE report_month = '2018-01'
    UNION ALL
    SELECT 'recent_listing_sales', row_number() OVER (ORDER BY report_month),
           ['report_month', 'Ada', 'Zoé', 'Ben'],
           [report_month,
            CAST(sum(lines_sold) FILTER (manager = 'Ada') AS VARCHAR),
            CAST(sum(lines_sold) FILTER (manager = 'Zoé') AS VARCHAR),
            CAST(sum(lines_sold) FILTER (manager = 'Ben') AS VARCHAR)]
    FROM manager_kpis WHERE report_month IN ('2017-12', '2018-01') GROUP BY report_month
    UNION ALL
    SELECT 'monthly_order_count', row_number() OVER (ORDER BY report_month),
           ['report_month', 'order_count'], [report_month, CAST(order_count AS VARCHAR)]
    FROM order_counts WHERE report_month IN ('2017-12', '2018-01')
)
SELECT output_name, row_no, CAST(place AS INTEGER) AS column_no, names[place] AS column_name,
       coalesce(cells[place], '') AS cell_text
FROM (SELECT *, unnest(range(1, len(names) + 1)) AS place FROM records)
