-- Backfilled refund table: strict text dates, last row in arrival order per refund key.
WITH staged AS (
  SELECT * REPLACE (
      CASE WHEN regexp_matches(refund_date, '^\d{8}$') THEN CAST(try_strptime(refund_date, '%Y%m%d') AS DATE) END AS refund_date,
      CASE WHEN regexp_matches(departure_date, '^\d{8}$') THEN CAST(try_strptime(departure_date, '%Y%m%d') AS DATE) END AS departure_date,
      CASE WHEN regexp_matches(purchase_date, '^\d{8}$') THEN CAST(try_strptime(purchase_date, '%Y%m%d') AS DATE) END AS purchase_date,
      CASE WHEN regexp_matches(cancelation_time, '^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(cancelation_time, '%Y/%m/%d %H:%M:%S') END AS cancelation_time,
      CAST(coalesce(refund_charge_rate, 0) AS DECIMAL(6,4)) AS refund_charge_rate,
      CAST(coalesce(refund_charge, 0) AS DECIMAL(12,2)) AS refund_charge,
      CAST(coalesce(refund_amount, 0) AS DECIMAL(12,2)) AS refund_amount,
      CAST(coalesce(actual_refund_amount, 0) AS DECIMAL(12,2)) AS actual_refund_amount,
      CAST(coalesce(original_ticket_price, 0) AS DECIMAL(12,2)) AS original_ticket_price)
  FROM ticket_refunds),
ranked AS (
  SELECT *, strftime(refund_date, '%Y-%m') AS refund_month,
    row_number() OVER (PARTITION BY order_no, ticket_no, refund_date ORDER BY file_time DESC, source_file DESC, row_no DESC) AS r
  FROM staged WHERE order_no IS NOT NULL AND ticket_no IS NOT NULL AND refund_date IS NOT NULL)
SELECT order_no, ticket_no, refund_date, refund_month, seq_no, cancelation_time, refund_type, refund_charge_rate,
  refund_charge, refund_amount, plat_trade_no, refund_method, refund_state, actual_refund_amount, refund_bank_name,
  refund_account, refund_account_name, ticketing_station, departure_date, train_no, origin_code, destination_code,
  purchase_date, seat_class, original_ticket_price, add_refund_status_ticket, source_file
FROM ranked WHERE r = 1
