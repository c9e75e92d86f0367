-- Uses: assignments
SELECT * FROM assignments QUALIFY count(*) OVER (PARTITION BY shop_id) = 1
