SELECT 'custom_fields' AS table_name, count(*) AS row_count FROM custom_fields
UNION ALL SELECT 'partners', count(*) FROM partners
UNION ALL SELECT 'stock_moves', count(*) FROM stock_moves
