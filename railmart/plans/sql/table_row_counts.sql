-- Exact rows of the eight current tables and the three marts.
WITH {{current_sales}}, {{current_refunds}}, {{current_occupancy}}, {{current_middleware}}, {{current_xendit}},
{{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}}, {{sales_mart_rows}}, {{refund_mart_rows}}, {{occupancy_mart_rows}}
SELECT 'sales' AS table_name, count(*) AS rows FROM current_sales
UNION ALL SELECT 'refund', count(*) FROM current_refunds
UNION ALL SELECT 'occupancy', count(*) FROM current_occupancy
UNION ALL SELECT 'middleware', count(*) FROM current_middleware
UNION ALL SELECT 'pg_xendit', count(*) FROM current_xendit
UNION ALL SELECT 'pg_finnet', count(*) FROM current_finnet
UNION ALL SELECT 'pg_doku_qr', count(*) FROM current_doku_qr
UNION ALL SELECT 'pg_doku_all', count(*) FROM current_doku_all
UNION ALL SELECT 'sales_mart', count(*) FROM sales_mart
UNION ALL SELECT 'refund_mart', count(*) FROM refund_mart
UNION ALL SELECT 'occupancy_mart', count(*) FROM occupancy_mart
