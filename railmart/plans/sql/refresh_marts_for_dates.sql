-- Mart rows per date refreshed after the files that arrived from 2026-06-01 on.
WITH {{current_sales}}, {{current_refunds}}, {{current_occupancy}}, {{current_middleware}}, {{current_xendit}},
{{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}}, {{landed_rows}}, {{sales_mart_rows}}, {{refund_mart_rows}},
{{occupancy_mart_rows}},
aff AS (
  SELECT DISTINCT business_date AS summary_date FROM landed_rows
  WHERE reason IS NULL AND source_type IN ('sales', 'refund', 'occupancy') AND file_time >= TIMESTAMP '2026-06-01 00:00:00'
    AND business_date IS NOT NULL)
SELECT 'sales' AS mart, a.summary_date, count(s.summary_date) AS group_rows FROM aff a LEFT JOIN sales_mart s USING (summary_date) GROUP BY 1, 2
UNION ALL
SELECT 'refund', a.summary_date, count(r.summary_date) FROM aff a LEFT JOIN refund_mart r USING (summary_date) GROUP BY 1, 2
UNION ALL
SELECT 'occupancy', a.summary_date, count(o.summary_date) FROM aff a LEFT JOIN occupancy_mart o USING (summary_date) GROUP BY 1, 2
