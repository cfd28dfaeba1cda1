-- Backfilled sales table (CTE backfilled_sales): staged rows as given, newest sequence per key.
-- A CTE fragment; statements that need it start with WITH and include it.
sales_staged AS (
  SELECT *, strftime(purchase_date, '%Y-%m') AS purchase_month FROM (
    SELECT * REPLACE (CAST(coalesce(original_ticket_price, 0) AS DECIMAL(12,2)) AS original_ticket_price,
      CAST(coalesce(before_tax_price, 0) AS DECIMAL(12,2)) AS before_tax_price,
      CAST(coalesce(after_tax_price, 0) AS DECIMAL(12,2)) AS after_tax_price,
      CAST(coalesce(tax_rate, 0) AS DECIMAL(6,4)) AS tax_rate, CAST(coalesce(discount_rate, 1) AS DECIMAL(6,4)) AS discount_rate)
    FROM ticket_sales
    WHERE order_no IS NOT NULL AND ticket_no IS NOT NULL AND purchase_date BETWEEN DATE '2023-10-01' AND DATE '2027-12-31')),
sales_staged_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_no, ticket_no, purchase_date
                               ORDER BY seq_no DESC NULLS LAST, file_time DESC, source_file DESC, row_no DESC) AS newest
  FROM sales_staged),
backfilled_sales AS (
  SELECT order_no, ticket_no, purchase_date, purchase_month, seq_no, passenger_name, nik_passport_no, nationality,
    ticketing_station, operator_name, departure_date, train_no, origin, origin_code, destination, destination_code,
    purchase_time, departure_time, cars_number, seat_number, seat_class, ticket_type, original_ticket_price,
    discount_type, discount_rate, before_tax_price, tax_rate, after_tax_price, ticketing_channel, payment_method,
    plat_trade_no, payment_gateway, b2b_partner, add_sales_status_ticket, source_file
  FROM sales_staged_ranked WHERE newest = 1)
