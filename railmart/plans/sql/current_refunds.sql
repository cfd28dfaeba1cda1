-- Current refund table: parsed text dates, rejects removed, folded per refund key in arrival order.
-- A CTE fragment; statements that need it start with WITH and include it.
refunds_clean AS (
  SELECT *, strftime(refund_date, '%Y-%m') AS refund_month FROM (
  SELECT source_file,
    file_time,
    row_no,
    seq_no,
    CASE WHEN regexp_matches(trim(refund_date), '^\d{8}$') THEN CAST(try_strptime(trim(refund_date), '%Y%m%d') AS DATE) WHEN regexp_matches(trim(refund_date), '^\d{4}-\d{1,2}-\d{1,2}$') THEN CAST(try_strptime(trim(refund_date), '%Y-%m-%d') AS DATE) END AS refund_date,
    CASE WHEN regexp_matches(trim(departure_date), '^\d{8}$') THEN CAST(try_strptime(trim(departure_date), '%Y%m%d') AS DATE) WHEN regexp_matches(trim(departure_date), '^\d{4}-\d{1,2}-\d{1,2}$') THEN CAST(try_strptime(trim(departure_date), '%Y-%m-%d') AS DATE) END AS departure_date,
    CASE WHEN regexp_matches(trim(purchase_date), '^\d{8}$') THEN CAST(try_strptime(trim(purchase_date), '%Y%m%d') AS DATE) WHEN regexp_matches(trim(purchase_date), '^\d{4}-\d{1,2}-\d{1,2}$') THEN CAST(try_strptime(trim(purchase_date), '%Y-%m-%d') AS DATE) END AS purchase_date,
    CASE WHEN regexp_matches(trim(cancelation_time), '^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(trim(cancelation_time), '%Y/%m/%d %H:%M:%S') END AS cancelation_time,
    substring(trim(coalesce(refund_type, '')), 1, 100) AS refund_type,
    substring(trim(coalesce(plat_trade_no, '')), 1, 100) AS plat_trade_no,
    substring(trim(coalesce(refund_method, '')), 1, 50) AS refund_method,
    substring(trim(coalesce(refund_state, '')), 1, 50) AS refund_state,
    substring(trim(coalesce(refund_bank_name, '')), 1, 100) AS refund_bank_name,
    substring(trim(coalesce(refund_account, '')), 1, 100) AS refund_account,
    substring(trim(coalesce(refund_account_name, '')), 1, 150) AS refund_account_name,
    substring(trim(coalesce(order_no, '')), 1, 50) AS order_no,
    substring(trim(coalesce(ticket_no, '')), 1, 50) AS ticket_no,
    substring(trim(coalesce(ticketing_station, '')), 1, 100) AS ticketing_station,
    substring(trim(coalesce(train_no, '')), 1, 50) AS train_no,
    substring(trim(coalesce(origin_code, '')), 1, 20) AS origin_code,
    substring(trim(coalesce(destination_code, '')), 1, 20) AS destination_code,
    substring(trim(coalesce(seat_class, '')), 1, 50) AS seat_class,
    substring(trim(coalesce(add_refund_status_ticket, '')), 1, 100) AS add_refund_status_ticket,
    CAST(coalesce(refund_charge_rate, 0) AS DECIMAL(6,4)) AS refund_charge_rate,
    CAST(coalesce(refund_charge, 0) AS DECIMAL(12,2)) AS refund_charge,
    CAST(coalesce(refund_amount, 0) AS DECIMAL(12,2)) AS refund_amount,
    CAST(coalesce(actual_refund_amount, 0) AS DECIMAL(12,2)) AS actual_refund_amount,
    CAST(coalesce(original_ticket_price, 0) AS DECIMAL(12,2)) AS original_ticket_price
  FROM ticket_refunds)),
refunds_ok AS (
  SELECT * FROM refunds_clean
  WHERE order_no <> '' AND ticket_no <> '' AND refund_date BETWEEN DATE '2023-10-01' AND DATE '2027-12-31'),
refunds_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY order_no, ticket_no, refund_date ORDER BY file_time, source_file, row_no) AS first_rank,
    row_number() OVER (PARTITION BY order_no, ticket_no, refund_date ORDER BY file_time DESC, source_file DESC, row_no DESC) AS last_rank
  FROM refunds_ok),
current_refunds AS (
  SELECT order_no, ticket_no, refund_date, f.refund_month, f.seq_no, f.cancelation_time, f.refund_type, f.refund_charge_rate, l.refund_charge, f.refund_amount, f.plat_trade_no, l.refund_method, l.refund_state, l.actual_refund_amount, f.refund_bank_name, f.refund_account, f.refund_account_name, f.ticketing_station, f.departure_date, f.train_no, f.origin_code, f.destination_code, f.purchase_date, f.seat_class, f.original_ticket_price, l.add_refund_status_ticket, f.source_file
  FROM refunds_ranked f JOIN refunds_ranked l USING (order_no, ticket_no, refund_date)
  WHERE f.first_rank = 1 AND l.last_rank = 1)
