-- Middleware x Xendit and middleware x Finnet pairs on the golden reference.
WITH {{current_middleware}}, {{current_xendit}}, {{current_finnet}}
SELECT 'middleware_xendit' AS pair, count(*) AS pairs FROM current_middleware m JOIN current_xendit x ON m.business_serial_number = x.reference
  WHERE m.business_serial_number <> ''
UNION ALL
SELECT 'middleware_finnet', count(*) FROM current_middleware m JOIN current_finnet f ON m.business_serial_number = f.trx_invoice
  WHERE m.business_serial_number <> ''
