-- Keys of month 2026-12 to insert into or update in the copy built from rows landed before 2026-12-15.
WITH {{backfilled_sales}},
copy_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_no, ticket_no, purchase_date
                               ORDER BY seq_no DESC NULLS LAST, file_time DESC, source_file DESC, row_no DESC) AS newest_copy
  FROM sales_staged WHERE file_time < TIMESTAMP '2026-12-15 00:00:00'),
d AS (SELECT order_no, ticket_no, purchase_date, purchase_month, seq_no, passenger_name, nik_passport_no, nationality, ticketing_station, operator_name, departure_date, train_no, origin, origin_code, destination, destination_code, purchase_time, departure_time, cars_number, seat_number, seat_class, ticket_type, original_ticket_price, discount_type, discount_rate, before_tax_price, tax_rate, after_tax_price, ticketing_channel, payment_method, plat_trade_no, payment_gateway, b2b_partner, add_sales_status_ticket, source_file FROM copy_ranked WHERE newest_copy = 1 AND purchase_month = '2026-12'),
s AS (SELECT * FROM backfilled_sales WHERE purchase_month = '2026-12')
SELECT s.order_no, s.ticket_no, s.purchase_date, CASE WHEN d.order_no IS NULL THEN 'insert' ELSE 'update' END AS action
FROM s LEFT JOIN d ON s.order_no = d.order_no AND s.ticket_no = d.ticket_no AND s.purchase_date = d.purchase_date
WHERE d.order_no IS NULL
     OR s.purchase_month IS DISTINCT FROM d.purchase_month
     OR s.seq_no IS DISTINCT FROM d.seq_no
     OR s.passenger_name IS DISTINCT FROM d.passenger_name
     OR s.nik_passport_no IS DISTINCT FROM d.nik_passport_no
     OR s.nationality IS DISTINCT FROM d.nationality
     OR s.ticketing_station IS DISTINCT FROM d.ticketing_station
     OR s.operator_name IS DISTINCT FROM d.operator_name
     OR s.departure_date IS DISTINCT FROM d.departure_date
     OR s.train_no IS DISTINCT FROM d.train_no
     OR s.origin IS DISTINCT FROM d.origin
     OR s.origin_code IS DISTINCT FROM d.origin_code
     OR s.destination IS DISTINCT FROM d.destination
     OR s.destination_code IS DISTINCT FROM d.destination_code
     OR s.purchase_time IS DISTINCT FROM d.purchase_time
     OR s.departure_time IS DISTINCT FROM d.departure_time
     OR s.cars_number IS DISTINCT FROM d.cars_number
     OR s.seat_number IS DISTINCT FROM d.seat_number
     OR s.seat_class IS DISTINCT FROM d.seat_class
     OR s.ticket_type IS DISTINCT FROM d.ticket_type
     OR s.original_ticket_price IS DISTINCT FROM d.original_ticket_price
     OR s.discount_type IS DISTINCT FROM d.discount_type
     OR s.discount_rate IS DISTINCT FROM d.discount_rate
     OR s.before_tax_price IS DISTINCT FROM d.before_tax_price
     OR s.tax_rate IS DISTINCT FROM d.tax_rate
     OR s.after_tax_price IS DISTINCT FROM d.after_tax_price
     OR s.ticketing_channel IS DISTINCT FROM d.ticketing_channel
     OR s.payment_method IS DISTINCT FROM d.payment_method
     OR s.plat_trade_no IS DISTINCT FROM d.plat_trade_no
     OR s.payment_gateway IS DISTINCT FROM d.payment_gateway
     OR s.b2b_partner IS DISTINCT FROM d.b2b_partner
     OR s.add_sales_status_ticket IS DISTINCT FROM d.add_sales_status_ticket
     OR s.source_file IS DISTINCT FROM d.source_file
