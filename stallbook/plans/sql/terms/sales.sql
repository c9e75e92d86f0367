-- Uses: typed_lines
SELECT * FROM typed_lines WHERE is_net
