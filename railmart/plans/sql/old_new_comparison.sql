-- Per month: rows and net amount of the ingested (old) and backfilled (new) sales tables.
WITH {{current_sales}}, {{backfilled_sales}},
o AS (SELECT purchase_month AS month, count(*) AS n, sum(after_tax_price) AS a FROM current_sales GROUP BY 1),
n AS (SELECT purchase_month AS month, count(*) AS n, sum(after_tax_price) AS a FROM backfilled_sales GROUP BY 1)
SELECT coalesce(o.month, n.month) AS month, CAST(coalesce(o.n, 0) AS BIGINT) AS old_rows, CAST(coalesce(n.n, 0) AS BIGINT) AS new_rows,
  CAST(coalesce(o.a, 0) AS DECIMAL(24,2)) AS old_amount, CAST(coalesce(n.a, 0) AS DECIMAL(24,2)) AS new_amount,
  CAST(coalesce(n.n, 0) - coalesce(o.n, 0) AS BIGINT) AS diff_rows, CAST(coalesce(n.a, 0) - coalesce(o.a, 0) AS DECIMAL(24,2)) AS diff_amount
FROM o FULL OUTER JOIN n ON o.month = n.month ORDER BY month
