-- Uses: scorecards
SELECT report_month,
       row_number() OVER (PARTITION BY report_month
                          ORDER BY c.first_listed_at NULLS LAST, shop_id) AS row_no,
       shop_id, coalesce(slug, '0') AS slug, shop_type, coalesce(pro_type, '0') AS pro_type,
       commission_rate, coalesce(display_name, '0') AS display_name, seller_id, am_id, manager,
       coalesce(first_listed_at, '0') AS first_listed_at,
       CAST(coalesce(first_month, 0) AS VARCHAR) AS first_month,
       CAST(coalesce(first_year, 0) AS VARCHAR) AS first_year,
       CAST(listings_m AS VARCHAR) AS listings_m,
       CAST(listings_prev_m AS VARCHAR) AS listings_prev_m,
       coalesce(regexp_replace(CAST(gmv_m AS VARCHAR), '\.(.)0?', ',\1'), '0') AS gmv_m,
       products_sold_2m,
       coalesce(regexp_replace(CAST(gmv_2m AS VARCHAR), '\.(.)0?', ',\1'), '0') AS gmv_2m
FROM scorecards c
