-- Daily trend of the sales mart over 2026-01-01 .. 2026-03-31.
WITH {{current_sales}},
mart AS (
  SELECT purchase_date AS summary_date, count(*) AS total_tickets, sum(original_ticket_price) AS total_gross_amount,
    sum(after_tax_price) AS total_net_amount
  FROM current_sales GROUP BY purchase_date)
SELECT summary_date, CAST(sum(total_tickets) AS BIGINT) AS tickets,
  CAST(sum(total_gross_amount) AS DECIMAL(24,2)) AS gross_revenue, CAST(sum(total_net_amount) AS DECIMAL(24,2)) AS net_revenue
FROM mart WHERE summary_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
GROUP BY summary_date ORDER BY summary_date
