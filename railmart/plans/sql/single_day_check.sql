-- Tickets and net revenue of 2026-06-15.
WITH {{current_sales}}
SELECT purchase_date, count(*) AS tickets, CAST(sum(after_tax_price) AS DECIMAL(22,2)) AS net_revenue
FROM current_sales WHERE purchase_date = DATE '2026-06-15' GROUP BY purchase_date
