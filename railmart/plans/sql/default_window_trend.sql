-- Daily trend over the default dashboard window.
WITH {{current_sales}}, {{sales_window}}
SELECT summary_date, CAST(sum(total_tickets) AS BIGINT) AS tickets, CAST(sum(total_gross_amount) AS DECIMAL(24,2)) AS gross_revenue,
  CAST(sum(total_net_amount) AS DECIMAL(24,2)) AS net_revenue
FROM window_rows GROUP BY summary_date ORDER BY summary_date
