-- Rows and amount per month of the three fact tables.
WITH {{current_sales}}, {{current_refunds}}, {{current_occupancy}}
SELECT table_name, month, rows, amount_sum FROM (
  SELECT 'sales' AS table_name, purchase_month AS month, count(*) AS rows, CAST(sum(after_tax_price) AS DECIMAL(24,2)) AS amount_sum FROM current_sales GROUP BY 2
  UNION ALL SELECT 'refund', refund_month, count(*), CAST(sum(refund_amount) AS DECIMAL(24,2)) FROM current_refunds GROUP BY 2
  UNION ALL SELECT 'occupancy', train_month, count(*), CAST(sum(total_fare) AS DECIMAL(24,2)) FROM current_occupancy GROUP BY 2)
ORDER BY table_name, month
