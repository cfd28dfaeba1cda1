-- Insert-only copy of the staged sales: each key keeps its first row in arrival order.
WITH {{backfilled_sales}},
first_rows AS (
  SELECT *, row_number() OVER (PARTITION BY order_no, ticket_no, purchase_date ORDER BY file_time, source_file, row_no) AS r
  FROM sales_staged)
SELECT order_no, ticket_no, purchase_date, purchase_month, seq_no, passenger_name, nik_passport_no, nationality,
  ticketing_station, operator_name, departure_date, train_no, origin, origin_code, destination, destination_code,
  purchase_time, departure_time, cars_number, seat_number, seat_class, ticket_type, original_ticket_price,
  discount_type, discount_rate, before_tax_price, tax_rate, after_tax_price, ticketing_channel, payment_method,
  plat_trade_no, payment_gateway, b2b_partner, add_sales_status_ticket, source_file
FROM first_rows WHERE r = 1
