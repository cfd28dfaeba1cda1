-- Staged business dates against the provisioned months 2023-10 .. 2027-12.
WITH d AS (
  SELECT 'sales' AS table_name, purchase_date AS d FROM ticket_sales
  UNION ALL SELECT 'refund', CASE WHEN regexp_matches(refund_date, '^\d{8}$') THEN CAST(try_strptime(refund_date, '%Y%m%d') AS DATE) END FROM ticket_refunds
  UNION ALL SELECT 'occupancy', train_date FROM train_occupancy)
SELECT table_name, min(d) AS min_date, max(d) AS max_date, count(*) AS rows,
  count(*) FILTER (WHERE d < DATE '2023-10-01' OR d > DATE '2027-12-31') AS out_of_range_rows,
  count(*) FILTER (WHERE d < DATE '2023-10-01' OR d > DATE '2027-12-31') = 0 AS load_ok
FROM d GROUP BY table_name
