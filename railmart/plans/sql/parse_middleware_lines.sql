-- Accepted, typed log lines without folding: one row per distinct (source_file, line_no).
WITH {{current_middleware}}
SELECT DISTINCT source_file, line_no, business_serial_number, middleware_serial_number, pg_serial_number,
  middleware_transaction_time, pg_transaction_time, transaction_currency, processing_fee, transaction_amount,
  settlement_amount, payment_gateway, payment_method, payment_channel, ticket_sales_channel, transaction_type,
  payment_bank, settlement_date, merchant_name, merchant_id, promotion_amount, consumer_id, passenger_name,
  himbara_fee, additional_vat
FROM mw_ok
