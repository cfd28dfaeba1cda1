-- Every month from the first to the last purchase month of the current sales table.
WITH {{current_sales}},
b AS (SELECT date_trunc('month', min(purchase_date)) AS a, date_trunc('month', max(purchase_date)) AS z FROM current_sales)
SELECT strftime(m, '%Y-%m') AS month, CAST(m AS DATE) AS start_date, CAST(m + INTERVAL 1 MONTH AS DATE) AS next_start
FROM b, generate_series(b.a, b.z, INTERVAL 1 MONTH) AS g(m)
WHERE b.a IS NOT NULL ORDER BY month
