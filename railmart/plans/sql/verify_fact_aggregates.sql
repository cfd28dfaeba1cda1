-- Counts, distinct dates, date range and amount sums of each fact table and its mart.
WITH {{current_sales}}, {{current_refunds}}, {{current_occupancy}}, {{sales_mart_rows}}, {{refund_mart_rows}}, {{occupancy_mart_rows}}
SELECT 'sales' AS table_name, count(*) AS rows, count(DISTINCT purchase_date) AS distinct_dates, min(purchase_date) AS min_date,
  max(purchase_date) AS max_date, CAST(coalesce(sum(after_tax_price), 0) AS DECIMAL(24,2)) AS amount_sum FROM current_sales
UNION ALL SELECT 'sales_mart', count(*), count(DISTINCT summary_date), min(summary_date), max(summary_date),
  CAST(coalesce(sum(total_net_amount), 0) AS DECIMAL(24,2)) FROM sales_mart
UNION ALL SELECT 'refund', count(*), count(DISTINCT refund_date), min(refund_date), max(refund_date),
  CAST(coalesce(sum(refund_amount), 0) AS DECIMAL(24,2)) FROM current_refunds
UNION ALL SELECT 'refund_mart', count(*), count(DISTINCT summary_date), min(summary_date), max(summary_date),
  CAST(coalesce(sum(total_refund_amount), 0) AS DECIMAL(24,2)) FROM refund_mart
UNION ALL SELECT 'occupancy', count(*), count(DISTINCT train_date), min(train_date), max(train_date),
  CAST(coalesce(sum(total_fare), 0) AS DECIMAL(24,2)) FROM current_occupancy
UNION ALL SELECT 'occupancy_mart', count(*), count(DISTINCT summary_date), min(summary_date), max(summary_date),
  CAST(coalesce(sum(total_fare), 0) AS DECIMAL(24,2)) FROM occupancy_mart
