-- Middleware serials that have tickets, with ticket count and first purchase date.
WITH {{current_middleware}}, {{current_sales}}
SELECT plat_trade_no AS business_serial_number, count(*) AS tickets, min(purchase_date) AS first_purchase_date
FROM current_sales
WHERE plat_trade_no <> '' AND plat_trade_no IN (SELECT business_serial_number FROM current_middleware)
GROUP BY plat_trade_no
