-- Sales months before 2025-01 moved to the archive: rows and net amount per month.
WITH {{current_sales}}
SELECT purchase_month, count(*) AS archived_rows, CAST(sum(after_tax_price) AS DECIMAL(22,2)) AS archived_net
FROM current_sales WHERE purchase_month < '2025-01' GROUP BY purchase_month
