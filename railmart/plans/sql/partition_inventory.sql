-- Rows per month partition of the fact tables and marts.
WITH {{current_sales}}, {{current_refunds}}, {{current_occupancy}}, {{sales_mart_rows}}, {{refund_mart_rows}}, {{occupancy_mart_rows}}
SELECT 'sales' AS table_name, purchase_month AS partition_month, count(*) AS rows FROM current_sales GROUP BY 2
UNION ALL SELECT 'refund', refund_month, count(*) FROM current_refunds GROUP BY 2
UNION ALL SELECT 'occupancy', train_month, count(*) FROM current_occupancy GROUP BY 2
UNION ALL SELECT 'sales_mart', strftime(summary_date, '%Y-%m'), count(*) FROM sales_mart GROUP BY 2
UNION ALL SELECT 'refund_mart', strftime(summary_date, '%Y-%m'), count(*) FROM refund_mart GROUP BY 2
UNION ALL SELECT 'occupancy_mart', strftime(summary_date, '%Y-%m'), count(*) FROM occupancy_mart GROUP BY 2
