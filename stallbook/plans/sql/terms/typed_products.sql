-- Every product with its month, day and price, and whether it is a listing.
SELECT *,
       nullif(regexp_extract(created_at, '^[1-9][0-9]{3}-(0[1-9]|1[0-2])'), '') AS listed_month,
       TRY_CAST(regexp_extract(created_at, '^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}') AS DATE) AS listed_on,
       CAST(listed_month || '-01' AS DATE) AS month_start,
       CASE WHEN regexp_full_match(price, ' *[+-]?[0-9]{1,12}(\.[0-9]+)? *')
            THEN CAST(trim(price) AS DECIMAL(18, 2)) END AS list_price,
       coalesce(status IN ('accepted', 'published', 'awaiting_crop', 'removed',
                           'removed_by_seller', 'sold_out'), false) AS is_listed
FROM products
