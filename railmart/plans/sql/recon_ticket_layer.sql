-- Ticket layer of the reconciliation window 2026-10-01 .. 2026-11-09.
WITH {{current_sales}}
SELECT plat_trade_no AS ref_id, min(order_no) AS hrts_order_no, CAST(count(*) AS INTEGER) AS hrts_ticket_count,
  min(ticketing_station) AS hrts_station, min(payment_gateway) AS hrts_gateway, min(ticketing_channel) AS hrts_channel,
  CAST(sum(after_tax_price) AS DECIMAL(22,2)) AS hrts_amount, min(purchase_date) AS hrts_purchase_date,
  min(try_strptime(strftime(purchase_date, '%Y-%m-%d') || ' ' || coalesce(purchase_time, '00:00:00'), '%Y-%m-%d %H:%M:%S')) AS hrts_trade_time
FROM current_sales
WHERE purchase_date BETWEEN DATE '2026-10-01' AND DATE '2026-11-09' AND plat_trade_no <> ''
GROUP BY plat_trade_no
