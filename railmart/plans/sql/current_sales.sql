-- Current sales table: cleaned landed rows, rejects removed, folded per ticket key in arrival order.
-- A CTE fragment; statements that need it start with WITH and include it.
sales_clean AS (
  SELECT file_time, row_no, substring(trim(coalesce(order_no, '')), 1, 50) AS order_no,
    substring(trim(coalesce(ticket_no, '')), 1, 50) AS ticket_no,
    purchase_date,
    strftime(purchase_date, '%Y-%m') AS purchase_month,
    seq_no,
    substring(trim(coalesce(passenger_name, '')), 1, 150) AS passenger_name,
    substring(trim(coalesce(nik_passport_no, '')), 1, 50) AS nik_passport_no,
    substring(trim(coalesce(nationality, '')), 1, 50) AS nationality,
    substring(trim(coalesce(ticketing_station, '')), 1, 100) AS ticketing_station,
    substring(trim(coalesce(operator_name, '')), 1, 100) AS operator_name,
    departure_date,
    substring(trim(coalesce(train_no, '')), 1, 50) AS train_no,
    substring(trim(coalesce(origin, '')), 1, 100) AS origin,
    substring(trim(coalesce(origin_code, '')), 1, 20) AS origin_code,
    substring(trim(coalesce(destination, '')), 1, 100) AS destination,
    substring(trim(coalesce(destination_code, '')), 1, 20) AS destination_code,
    CASE WHEN regexp_matches(trim(purchase_time), '^(\d{1,2}):(\d{2})(:(\d{2}))?$') THEN lpad(regexp_extract(trim(purchase_time), '^(\d{1,2}):(\d{2})(:(\d{2}))?$', 1), 2, '0') || ':' || regexp_extract(trim(purchase_time), '^(\d{1,2}):(\d{2})(:(\d{2}))?$', 2) || ':' || CASE WHEN regexp_extract(trim(purchase_time), '^(\d{1,2}):(\d{2})(:(\d{2}))?$', 4) = '' THEN '00' ELSE regexp_extract(trim(purchase_time), '^(\d{1,2}):(\d{2})(:(\d{2}))?$', 4) END END AS purchase_time,
    CASE WHEN regexp_matches(trim(departure_time), '^(\d{1,2}):(\d{2})(:(\d{2}))?$') THEN lpad(regexp_extract(trim(departure_time), '^(\d{1,2}):(\d{2})(:(\d{2}))?$', 1), 2, '0') || ':' || regexp_extract(trim(departure_time), '^(\d{1,2}):(\d{2})(:(\d{2}))?$', 2) || ':' || CASE WHEN regexp_extract(trim(departure_time), '^(\d{1,2}):(\d{2})(:(\d{2}))?$', 4) = '' THEN '00' ELSE regexp_extract(trim(departure_time), '^(\d{1,2}):(\d{2})(:(\d{2}))?$', 4) END END AS departure_time,
    substring(trim(coalesce(cars_number, '')), 1, 20) AS cars_number,
    substring(trim(coalesce(seat_number, '')), 1, 20) AS seat_number,
    substring(trim(coalesce(seat_class, '')), 1, 50) AS seat_class,
    substring(trim(coalesce(ticket_type, '')), 1, 50) AS ticket_type,
    coalesce(original_ticket_price, 0)::DECIMAL(12,2) AS original_ticket_price,
    substring(trim(coalesce(discount_type, '')), 1, 50) AS discount_type,
    coalesce(discount_rate, 1)::DECIMAL(6,4) AS discount_rate,
    coalesce(before_tax_price, 0)::DECIMAL(12,2) AS before_tax_price,
    coalesce(tax_rate, 0)::DECIMAL(6,4) AS tax_rate,
    coalesce(after_tax_price, 0)::DECIMAL(12,2) AS after_tax_price,
    substring(trim(coalesce(ticketing_channel, '')), 1, 50) AS ticketing_channel,
    substring(trim(coalesce(payment_method, '')), 1, 50) AS payment_method,
    substring(trim(coalesce(plat_trade_no, '')), 1, 100) AS plat_trade_no,
    substring(trim(coalesce(payment_gateway, '')), 1, 50) AS payment_gateway,
    substring(trim(coalesce(b2b_partner, '')), 1, 50) AS b2b_partner,
    substring(trim(coalesce(add_sales_status_ticket, '')), 1, 100) AS add_sales_status_ticket,
    source_file
  FROM ticket_sales),
sales_ok AS (
  SELECT * FROM sales_clean
  WHERE order_no <> '' AND ticket_no <> '' AND purchase_date BETWEEN DATE '2023-10-01' AND DATE '2027-12-31'),
sales_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY order_no, ticket_no, purchase_date ORDER BY file_time, source_file, row_no) AS first_rank,
    row_number() OVER (PARTITION BY order_no, ticket_no, purchase_date ORDER BY file_time DESC, source_file DESC, row_no DESC) AS last_rank
  FROM sales_ok),
current_sales AS (
  SELECT order_no, ticket_no, purchase_date, f.purchase_month, f.seq_no, l.passenger_name, f.nik_passport_no, f.nationality, f.ticketing_station, f.operator_name, f.departure_date, f.train_no, f.origin, f.origin_code, f.destination, f.destination_code, f.purchase_time, f.departure_time, f.cars_number, f.seat_number, f.seat_class, f.ticket_type, f.original_ticket_price, f.discount_type, f.discount_rate, f.before_tax_price, f.tax_rate, l.after_tax_price, l.ticketing_channel, l.payment_method, f.plat_trade_no, l.payment_gateway, f.b2b_partner, l.add_sales_status_ticket, f.source_file
  FROM sales_ranked f JOIN sales_ranked l USING (order_no, ticket_no, purchase_date)
  WHERE f.first_rank = 1 AND l.last_rank = 1)
