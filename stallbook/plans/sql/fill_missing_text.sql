SELECT shop_id, coalesce(slug, '0') AS slug, coalesce(pro_type, '0') AS pro_type,
       coalesce(display_name, '0') AS display_name
FROM shops
