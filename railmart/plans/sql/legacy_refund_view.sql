-- The current refund table under its legacy captions; refund day and cancelation time as text.
WITH {{current_refunds}}
SELECT
  CAST(seq_no AS VARCHAR) AS "Seq No",
  strftime(refund_date, '%Y%m%d') AS "Refund date",
  strftime(cancelation_time, '%Y/%m/%d %H:%M:%S') AS "Cancelation Time",
  refund_type AS "Refund Type",
  CAST(NULL AS VARCHAR) AS "Refund Person",
  refund_charge_rate AS "Refund charge rate",
  refund_charge AS "Refund Charge",
  refund_amount AS "Refund Amount",
  CAST(NULL AS VARCHAR) AS "refundtradeno",
  plat_trade_no AS "plattradeno",
  CAST(NULL AS VARCHAR) AS "Refund Bank Code",
  refund_bank_name AS "Refund Bank Name",
  refund_method AS "refundmethod",
  refund_state AS "refundstate",
  refund_account AS "Refund Account",
  refund_account_name AS "Refund Account Name",
  actual_refund_amount AS "Actual Refund Amount",
  CAST(NULL AS VARCHAR) AS "Passenger Name",
  CAST(NULL AS VARCHAR) AS "NIK/Passport No.",
  CAST(NULL AS VARCHAR) AS "nationality",
  order_no AS "Order No.",
  ticket_no AS "Ticket No.",
  ticketing_station AS "Ticketing Station",
  CAST(NULL AS VARCHAR) AS "Business Area",
  CAST(NULL AS VARCHAR) AS "Office No.",
  CAST(NULL AS VARCHAR) AS "Window No.",
  CAST(NULL AS VARCHAR) AS "Shift No.",
  CAST(NULL AS VARCHAR) AS "Operator Name",
  CAST(NULL AS DATE) AS "Ticketing Time",
  departure_date AS "Departure Date",
  train_no AS "Train No.",
  CAST(NULL AS VARCHAR) AS "origin",
  CAST(NULL AS VARCHAR) AS "Cars Number",
  CAST(NULL AS VARCHAR) AS "Seat Number",
  origin_code AS "Origin Code",
  purchase_date AS "Purchase Date",
  CAST(NULL AS VARCHAR) AS "Purchase Time",
  CAST(NULL AS VARCHAR) AS "Departure Time",
  CAST(NULL AS VARCHAR) AS "destination",
  destination_code AS "Destination Code",
  CAST(NULL AS DATE) AS "Arrival Date",
  CAST(NULL AS VARCHAR) AS "Arrival Time",
  seat_class AS "Seat Class",
  CAST(NULL AS VARCHAR) AS "Ticket Type",
  original_ticket_price AS "Original Ticket Price"
FROM current_refunds
