-- Rows of the ten newest purchase dates.
WITH {{current_sales}}
SELECT purchase_date, count(*) AS rows FROM current_sales GROUP BY purchase_date ORDER BY purchase_date DESC LIMIT 10
