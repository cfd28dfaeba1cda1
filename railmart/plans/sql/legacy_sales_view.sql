-- The current sales table under its legacy captions; captions without a table column are typed NULLs.
WITH {{current_sales}}
SELECT
  seq_no AS "Seq No",
  passenger_name AS "Passenger Name",
  nik_passport_no AS "NIK/Passport No.",
  nationality AS "nationality",
  order_no AS "Order No.",
  ticket_no AS "Ticket No.",
  ticketing_station AS "Ticketing Station",
  CAST(NULL AS VARCHAR) AS "Business Area",
  CAST(NULL AS VARCHAR) AS "Office No.",
  CAST(NULL AS VARCHAR) AS "Window No.",
  CAST(NULL AS VARCHAR) AS "Shift No.",
  operator_name AS "Operator Name",
  strftime(CAST(NULL AS DATE), '%Y%m%d') AS "Ticketing Time",
  departure_date AS "Departure Date",
  train_no AS "Train No.",
  origin AS "origin",
  cars_number AS "Cars Number",
  seat_number AS "Seat Number",
  origin_code AS "Origin Code",
  purchase_date AS "Purchase Date",
  purchase_time AS "Purchase Time",
  departure_time AS "Departure Time",
  destination AS "destination",
  destination_code AS "Destination Code",
  CAST(NULL AS DATE) AS "Arrival Date",
  CAST(NULL AS VARCHAR) AS "Arrival Time",
  seat_class AS "Seat Class",
  ticket_type AS "Ticket Type",
  original_ticket_price AS "Original Ticket Price",
  discount_type AS "Discount Type",
  discount_rate AS "Discount Rate",
  before_tax_price AS "Before Tax Price",
  tax_rate AS "Tax Rate",
  after_tax_price AS "After Tax Price",
  ticketing_channel AS "Ticketing Channel",
  payment_method AS "Payment Method",
  CAST(NULL AS VARCHAR) AS "Trade No",
  plat_trade_no AS "PlatTrade No",
  payment_gateway AS "Payment Gateway",
  b2b_partner AS "B2B Partner"
FROM current_sales
