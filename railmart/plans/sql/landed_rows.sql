-- Every cleaned landed row of the eight kinds with its first broken rule (NULL when accepted) and business date.
-- A CTE fragment; needs the eight current_* fragments before it.
landed_rows AS (
  SELECT 'ticket_sales' AS table_name, 'sales' AS source_type, CAST(NULL AS VARCHAR) AS provider, source_file, file_time, row_no,
    CASE WHEN order_no = '' OR ticket_no = '' THEN 'missing_key' WHEN purchase_date IS NULL THEN 'missing_date'
         WHEN purchase_date < DATE '2023-10-01' OR purchase_date > DATE '2027-12-31' THEN 'date_out_of_range' END AS reason,
    purchase_date AS business_date
  FROM sales_clean
  UNION ALL
  SELECT 'ticket_refunds', 'refund', NULL, source_file, file_time, row_no,
    CASE WHEN order_no = '' OR ticket_no = '' THEN 'missing_key' WHEN refund_date IS NULL THEN 'missing_date'
         WHEN refund_date < DATE '2023-10-01' OR refund_date > DATE '2027-12-31' THEN 'date_out_of_range' END,
    refund_date
  FROM refunds_clean
  UNION ALL
  SELECT 'train_occupancy', 'occupancy', NULL, source_file, file_time, row_no,
    CASE WHEN train_no = '' OR origin = '' OR destination = '' OR seat_class = '' THEN 'missing_key'
         WHEN train_date IS NULL THEN 'missing_date' END,
    train_date
  FROM occupancy_clean
  UNION ALL
  SELECT 'mw_log_lines', 'middleware', NULL, source_file, file_time, line_no,
    CASE WHEN business_serial_number = '' THEN 'missing_key' END, CAST(middleware_transaction_time AS DATE)
  FROM mw_parsed
  UNION ALL
  SELECT 'gw_xendit', 'pg_xendit', 'xendit', source_file, file_time, row_no,
    CASE WHEN transaction_id = '' THEN 'missing_key' END, CAST(payment_date AS DATE)
  FROM xendit_clean
  UNION ALL
  SELECT 'gw_finnet', 'pg_finnet', 'finnet', source_file, file_time, row_no,
    CASE WHEN trx_invoice = '' THEN 'missing_key' END, CAST(payment_at_dt AS DATE)
  FROM finnet_clean
  UNION ALL
  SELECT 'gw_doku_qr', 'pg_doku_qr', 'doku_qr', source_file, file_time, row_no,
    CASE WHEN transaction_id = '' THEN 'missing_key' END, CAST(transaction_date AS DATE)
  FROM doku_qr_clean
  UNION ALL
  SELECT 'gw_doku_all', 'pg_doku_all', 'doku_all', source_file, file_time, row_no,
    CASE WHEN invoice_number = '' THEN 'missing_key' END, CAST(transaction_date AS DATE)
  FROM doku_all_clean),
distinct_landed AS (SELECT DISTINCT * FROM landed_rows),
audit_log AS (
  SELECT source_file, min(file_time) AS file_time, min(source_type) AS source_type, min(provider) AS provider,
    count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_accepted,
    count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected,
    min(business_date) FILTER (WHERE reason IS NULL) AS first_affected_date
  FROM distinct_landed GROUP BY source_file)
