-- Uses: csv_records
WITH needs(extract_name, needed) AS (VALUES
    ('order.csv', ['Order number', 'Created at', 'Order status', 'Order product status',
                   'Product Sku', 'Seller id', 'GMV']),
    ('product.csv', ['_id', 'sku', 'createdAt', 'status', 'createdBy', 'shop._id', 'shop.name',
                     'pricing.price.value']),
    ('shop.csv', ['_id', 'slug', 'shopType', 'proType', 'commissionRate', 'displayName', 'user',
                  'accountManager'])
),
headers AS (
    SELECT DISTINCT extract_name, header_line, string_split(header_line, ',') AS given, needed
    FROM extract_records JOIN needs USING (extract_name)
    WHERE header_line IS NOT NULL
)
SELECT extract_name, header_line,
       coalesce(array_to_string(list_sort(
           [n FOR n IN needed IF NOT list_contains(given, n)]), '|'), '') AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct(
           [n FOR n IN given IF NOT list_contains(needed, n)])), '|'), '') AS extra_columns,
       count(well_formed) AS record_count,
       count(*) FILTER (NOT well_formed) AS broken_records,
       count(*) FILTER (well_formed AND len(fields) < len(given)) AS short_records,
       count(*) FILTER (well_formed AND len(fields) > len(given)) AS long_records
FROM headers LEFT JOIN csv_records USING (extract_name, header_line)
GROUP BY extract_name, header_line, given, needed
