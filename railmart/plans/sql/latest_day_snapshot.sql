-- Newest sales day with its tickets and net revenue.
WITH {{current_sales}}
SELECT max(purchase_date) AS latest_date, CAST(count(*) AS BIGINT) AS tickets, CAST(coalesce(sum(after_tax_price), 0) AS DECIMAL(24,2)) AS net_revenue
FROM current_sales WHERE purchase_date = (SELECT max(purchase_date) FROM current_sales)
