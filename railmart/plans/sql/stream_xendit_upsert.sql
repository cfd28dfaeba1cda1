-- Xendit table kept by the streaming upsert, listed columns.
WITH {{current_xendit}}
SELECT transaction_id, reference, status, type, amount, net_amount, payment_date, settlement_status, actual_settlement_time, total_fee, total_vat, source_file FROM current_xendit
